-- One row per action of each published visit document.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") decode(value) AS v
  FROM topic_messages WHERE topic = 'web-visits'
),
vis AS (
  SELECT v FROM m
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_extract_string(v, '$.idVisit') IS NOT NULL
),
a AS (
  SELECT v, i, json_extract(v, '$.actionDetails[' || (i - 1) || ']') AS act
  FROM vis, range(1, CAST(coalesce(json_array_length(v, '$.actionDetails'), 0) AS BIGINT) + 1) t(i)
)
SELECT CAST(json_extract_string(v, '$.idVisit') AS BIGINT) AS idVisit,
       CAST(i AS INTEGER) AS position,
       CAST(json_extract_string(v, '$.idSite') AS INTEGER) AS idSite,
       json_extract_string(v, '$.visitorId') AS visitorId,
       json_extract_string(v, '$.visitorType') AS visitorType,
       CAST(json_extract_string(v, '$.serverDate') AS DATE) AS serverDate,
       json_extract_string(v, '$.referrerType') AS referrerType,
       json_extract_string(act, '$.type') AS type,
       json_extract_string(act, '$.url') AS url,
       json_extract_string(act, '$.pageTitle') AS pageTitle,
       CAST(json_extract_string(act, '$.timeSpent') AS INTEGER) AS timeSpent,
       json_extract_string(act, '$.goalName') AS goalName,
       json_extract_string(v, '$.dimension1') AS segment,
       json_extract_string(v, '$.dimension2') AS region,
       json_extract_string(act, '$.customDimensions.dimension3') AS content_type
FROM a
