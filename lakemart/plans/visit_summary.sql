-- One row per visit with visitor-wide totals (reference SQL for visit_summary).
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY load_ts) AS rn FROM site_actions
  ) WHERE rn = 1
),
v AS (
  SELECT visitor_id, visit_id, visit_day,
         count(*) AS rows_,
         sum(CASE WHEN seconds_label IS NOT NULL AND seconds_spent IS NOT NULL THEN seconds_spent ELSE 0 END) AS secs,
         max(CASE WHEN visitor_type = 'returning' THEN 1 ELSE 0 END) AS known,
         max(CASE WHEN visit_actions = 1 AND visit_conversions = 0 THEN 1 ELSE 0 END) AS bounce,
         count(*) FILTER (WHERE event_kind = 'action') AS views,
         count(*) FILTER (WHERE page_position = 1) AS entries,
         count(*) FILTER (WHERE event_kind = 'goal' AND goal_name IN ('contact_request','account_creation','weekly_news_signup','daily_news_signup','loan_request')) AS leads,
         count(*) FILTER (WHERE event_kind = 'goal' AND goal_name IS NOT NULL AND goal_name NOT IN ('contact_request','account_creation','weekly_news_signup','daily_news_signup','loan_request')) AS other_goals,
         sum(seconds_spent) AS seconds_spent,
         sum(visit_seconds) AS vsec
  FROM a GROUP BY visitor_id, visit_id, visit_day
),
t AS (
  SELECT visitor_id, sum(rows_) AS visitor_rows, sum(secs) AS visitor_seconds FROM v GROUP BY visitor_id
)
SELECT v.visitor_id, v.visit_id, v.visit_day,
       CAST(t.visitor_rows AS BIGINT) AS visitor_rows,
       CAST(t.visitor_seconds AS BIGINT) AS visitor_seconds,
       CAST(CASE WHEN t.visitor_seconds > 60 THEN 1 ELSE 0 END AS INTEGER) AS qualified,
       CAST(v.known AS INTEGER) AS known,
       CAST(v.bounce AS INTEGER) AS bounce,
       CAST(v.views AS BIGINT) AS views,
       CAST(v.entries AS BIGINT) AS entries,
       CAST(v.leads AS BIGINT) AS leads,
       CAST(v.other_goals AS BIGINT) AS other_goals,
       CAST(v.seconds_spent AS BIGINT) AS seconds_spent,
       CAST(v.vsec AS DOUBLE) / CAST(t.visitor_rows AS DOUBLE) AS allocated_duration
FROM v JOIN t USING (visitor_id)
