-- Views (one per action) and distinct visits per site and hour, rows loaded over 24 hours late excluded.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM site_actions WHERE event_kind = 'action')
SELECT site_id, date_trunc('hour', action_ts) AS hour,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM a WHERE NOT (load_ts - action_ts > INTERVAL 24 HOUR)
GROUP BY site_id, date_trunc('hour', action_ts)
