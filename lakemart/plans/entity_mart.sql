-- One account and newest-address location per in-scope establishment (literal tier definition).
WITH e AS (SELECT * FROM establishments WHERE in_scope = '1' AND siren IS NOT NULL),
p AS (
  SELECT e.siret, a.account_code,
    CASE
      WHEN a.siret = e.siret AND a.account_state = 'A' THEN 0
      WHEN a.siret = e.siret AND a.account_state <> 'A' THEN 1
      WHEN a.account_state = 'A' THEN 3
      ELSE 4 END AS lvl
  FROM e JOIN accounts a ON a.siren = e.siren
),
c AS (SELECT siret, account_code FROM (SELECT *, min(lvl) OVER (PARTITION BY siret) AS f FROM p) WHERE lvl = f),
ca AS (
  SELECT c.siret, c.account_code, pa.postal_code, pa.city, pa.recorded_at
  FROM c LEFT JOIN postal_addresses pa ON pa.account_code = c.account_code
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY siret
      ORDER BY recorded_at DESC NULLS LAST, account_code ASC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM ca
  ) WHERE rn = 1
)
SELECT e.siren, e.siret, e.legal_name, e.sub_category, b.city, d.region_name, b.account_code, e.is_group_head
FROM e
LEFT JOIN best b ON b.siret = e.siret
LEFT JOIN departments d ON d.department_code = substr(b.postal_code, 1, 2)
