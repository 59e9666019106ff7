-- Candidate accounts of in-scope establishments with the tier that found them (literal tier definition).
WITH e AS (SELECT siren, siret FROM establishments WHERE in_scope = '1' AND siren IS NOT NULL),
p AS (
  SELECT e.siret, a.account_code,
    CASE
      WHEN a.siret = e.siret AND a.account_state = 'A' THEN 0
      WHEN a.siret = e.siret AND a.account_state <> 'A' THEN 1
      WHEN a.account_state = 'A' AND a.siret IS DISTINCT FROM e.siret
           AND EXISTS (SELECT 1 FROM establishments x WHERE x.siren = e.siren AND x.siret = a.siret) THEN 2
      WHEN a.account_state = 'A' THEN 3
      ELSE 4 END AS tier,
    CASE
      WHEN a.siret = e.siret AND a.account_state = 'A' THEN 0
      WHEN a.siret = e.siret AND a.account_state <> 'A' THEN 1
      WHEN a.account_state = 'A' THEN 3
      ELSE 4 END AS lvl
  FROM e JOIN accounts a ON a.siren = e.siren
),
m AS (SELECT *, min(lvl) OVER (PARTITION BY siret) AS first_lvl FROM p)
SELECT siret, account_code, CAST(tier AS INTEGER) AS tier FROM m
WHERE (first_lvl IN (0, 1) AND lvl = first_lvl) OR (first_lvl = 3 AND lvl IN (0, 3)) OR first_lvl = 4
