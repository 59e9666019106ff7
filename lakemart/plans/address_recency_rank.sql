-- Every postal address numbered per account, newest first.
SELECT account_code, postal_code, city, recorded_at,
       CAST(row_number() OVER (PARTITION BY account_code
         ORDER BY recorded_at DESC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank
FROM postal_addresses
