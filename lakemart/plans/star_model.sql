-- Usage fact for run date 20250531 (no finance input).
WITH s AS (
  SELECT DISTINCT siren FROM establishments
  WHERE admin_state = 'A' AND in_scope = '1' AND is_head_office AND siren IS NOT NULL
)
SELECT '2025_05_' || s.siren AS fact_key, '2025_05' AS period, s.siren,
       CAST((SELECT count(DISTINCT a.account_code) FROM accounts a WHERE a.siren = s.siren) AS BIGINT) AS account_count,
       CAST(NULL AS DOUBLE) AS avg_revenue, CAST(NULL AS DOUBLE) AS signed_amount
FROM s
