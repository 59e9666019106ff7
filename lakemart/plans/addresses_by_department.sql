-- Address rows per two-character postal prefix.
SELECT substr(postal_code, 1, 2) AS dep, CAST(count(*) AS BIGINT) AS nbr FROM postal_addresses GROUP BY 1
