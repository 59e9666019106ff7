-- Entity dimension for run date 20250531.
SELECT '2025_05_' || e.siren AS entity_key, '2025' AS year, '2025_05' AS year_month,
       e.siret, e.siren, e.legal_name, e.sub_category, coalesce(e.is_group_head, false) AS is_group_head, a.account_code
FROM establishments e LEFT JOIN accounts a ON a.siren = e.siren
WHERE e.admin_state = 'A' AND e.in_scope = '1' AND e.is_head_office AND e.siren IS NOT NULL
