-- Per-visitor engagement profile over all history.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY load_ts) AS rn FROM site_actions) WHERE rn = 1
)
SELECT visitor_id,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT visit_id) AS BIGINT) AS n_visits,
       CAST(sum(CASE WHEN seconds_label IS NOT NULL AND seconds_spent IS NOT NULL THEN seconds_spent ELSE 0 END) AS BIGINT) AS total_seconds,
       sum(CASE WHEN seconds_label IS NOT NULL AND seconds_spent IS NOT NULL THEN seconds_spent ELSE 0 END) > 60 AS qualified,
       coalesce(bool_or(visitor_type = 'returning'), false) AS known,
       min(visit_day) AS first_day, max(visit_day) AS last_day
FROM a GROUP BY visitor_id
