-- Each account's newest postal address.
SELECT account_code, postal_code, city, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_code
           ORDER BY recorded_at DESC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM postal_addresses
) WHERE rn = 1
