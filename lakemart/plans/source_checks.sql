-- Row counts of the registry inputs.
SELECT 'establishments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS is_empty FROM establishments
UNION ALL SELECT 'accounts', CAST(count(*) AS BIGINT), count(*) = 0 FROM accounts
UNION ALL SELECT 'postal_addresses', CAST(count(*) AS BIGINT), count(*) = 0 FROM postal_addresses
UNION ALL SELECT 'departments', CAST(count(*) AS BIGINT), count(*) = 0 FROM departments
