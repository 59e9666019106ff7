-- Location dimension for run date 20250531.
WITH ed AS (
  SELECT DISTINCT '2025_05_' || e.siren AS entity_key, a.account_code
  FROM establishments e JOIN accounts a ON a.siren = e.siren
  WHERE e.admin_state = 'A' AND e.in_scope = '1' AND e.is_head_office AND e.siren IS NOT NULL
),
la AS (
  SELECT account_code, postal_code, city FROM (
    SELECT *, row_number() OVER (PARTITION BY account_code
      ORDER BY recorded_at DESC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM postal_addresses) WHERE rn = 1
)
SELECT ed.entity_key, ed.account_code, '2025_05' AS period, la.postal_code, d.department_code, la.city,
       CAST(0 AS BIGINT) AS population, d.region_name
FROM ed LEFT JOIN la ON la.account_code = ed.account_code
LEFT JOIN departments d ON d.department_code = substr(la.postal_code, 1, 2)
