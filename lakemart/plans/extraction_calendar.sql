-- Days each site still needs, from its cursor day to the day before 2025-07-01.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") decode(value) AS v
  FROM topic_messages WHERE topic = 'web-visits'
),
vis AS (
  SELECT CAST(json_extract_string(v, '$.idSite') AS INTEGER) AS idSite,
         CAST(json_extract_string(v, '$.serverDate') AS DATE) AS day,
         CAST(json_extract_string(v, '$.idVisit') AS BIGINT) AS idVisit
  FROM m
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_extract_string(v, '$.idVisit') IS NOT NULL
),
last AS (SELECT idSite, max(day) AS last_day FROM vis GROUP BY idSite),
cur AS (
  SELECT l.idSite, l.last_day, count(DISTINCT v.idVisit) AS day_offset
  FROM last l JOIN vis v ON v.idSite = l.idSite AND v.day = l.last_day GROUP BY l.idSite, l.last_day
)
SELECT idSite, CAST(d AS DATE) AS day,
       CAST(CASE WHEN CAST(d AS DATE) = last_day THEN day_offset ELSE 0 END AS BIGINT) AS start_offset
FROM cur, generate_series(CAST(last_day AS TIMESTAMP), TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)
WHERE last_day <= DATE '2025-06-30'
