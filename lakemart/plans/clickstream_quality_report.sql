-- Daily quality report on the raw clickstream.
SELECT visit_day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT action_id) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE load_ts - action_ts > INTERVAL 24 HOUR) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE event_kind IS NULL) AS BIGINT) AS null_kind,
       CAST(count(*) FILTER (WHERE event_kind IS NOT NULL AND event_kind NOT IN ('action','goal','event','download')) AS BIGINT) AS unknown_kind,
       CAST(count(*) FILTER (WHERE event_kind = 'action' AND url IS NULL) AS BIGINT) AS null_url_views
FROM site_actions GROUP BY visit_day
