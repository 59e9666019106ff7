-- Portfolio for run date 20250531 per region and sub-category, per region, and in total.
WITH e AS (
  SELECT siren, arg_min(coalesce(sub_category, chr(1)), siret) AS sub FROM establishments
  WHERE admin_state = 'A' AND in_scope = '1' AND is_head_office AND siren IS NOT NULL GROUP BY siren
),
f AS (SELECT siren, CAST(avg(avg_revenue) AS DECIMAL(30,6)) AS revenue, CAST(sum(signed_amount) AS DECIMAL(30,6)) AS signed FROM finances GROUP BY siren),
co AS (
  SELECT e.siren, nullif(e.sub, chr(1)) AS sub_category, f.revenue, f.signed,
         EXISTS (SELECT 1 FROM accounts a WHERE a.siren = e.siren AND a.account_state = 'A') AS customer
  FROM e LEFT JOIN f USING (siren)
),
la AS (
  SELECT account_code, postal_code FROM (
    SELECT *, row_number() OVER (PARTITION BY account_code
      ORDER BY recorded_at DESC NULLS LAST, postal_code ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM postal_addresses) WHERE rn = 1
),
r AS (
  SELECT DISTINCT a.siren, d.region_name FROM accounts a JOIN la USING (account_code) JOIN departments d ON d.department_code = substr(la.postal_code, 1, 2)
),
x AS (SELECT co.*, r.region_name FROM co LEFT JOIN r USING (siren)),
g AS (
  SELECT 'cell' AS level, region_name, sub_category, count(*) AS n, count(*) FILTER (WHERE customer) AS c, sum(revenue) AS revenue, count(revenue) AS known, sum(signed) AS signed
  FROM x GROUP BY region_name, sub_category
  UNION ALL SELECT 'region', region_name, NULL, count(*), count(*) FILTER (WHERE customer), sum(revenue), count(revenue), sum(signed) FROM x GROUP BY region_name
  UNION ALL SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE customer), sum(revenue), count(revenue), sum(signed) FROM co HAVING count(*) > 0
)
SELECT level, region_name, sub_category, n AS companies, c AS customers, CAST(revenue AS DOUBLE) AS revenue, known AS revenue_known, CAST(signed AS DOUBLE) AS signed FROM g
