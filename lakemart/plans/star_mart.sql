-- Flat star mart for run date 20250531.
WITH e AS (
  SELECT * FROM establishments
  WHERE admin_state = 'A' AND in_scope = '1' AND is_head_office AND siren IS NOT NULL
),
la AS (
  SELECT account_code, postal_code, city FROM (
    SELECT *, row_number() OVER (PARTITION BY account_code
      ORDER BY recorded_at DESC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM postal_addresses) WHERE rn = 1
)
SELECT e.siren, e.legal_name, e.sub_category, la.city, d.region_name, a.account_code,
       CASE WHEN coalesce(e.is_group_head, false) THEN 1 ELSE 0 END AS is_group_head
FROM e LEFT JOIN accounts a ON a.siren = e.siren
LEFT JOIN la ON la.account_code = a.account_code
LEFT JOIN departments d ON d.department_code = substr(la.postal_code, 1, 2)
