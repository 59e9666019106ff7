-- Weighted e-mail KPIs per operation, delivery, recipient and link (reference SQL for campaign_mart).
-- A sum of the weight 1/n over k matching rows of a group is written k / n.
WITH ops AS (
  SELECT operation_id, operation_name, operation_label, operation_type, created_at, highlight
  FROM mail_operations WHERE operation_name LIKE 'ACS_%' OR operation_name LIKE 'CMP_%'
),
dels AS (SELECT DISTINCT * FROM mail_deliveries),
snd AS (SELECT DISTINCT * FROM mail_sends),
rec AS (
  SELECT * FROM (SELECT DISTINCT * FROM mail_recipients)
  WHERE email IS NOT NULL AND NOT (email LIKE '%@staff.civic-lender.example')
),
j AS (
  SELECT o.operation_id, o.operation_name, o.operation_label, o.operation_type, o.created_at,
         CASE WHEN o.highlight = 1 THEN 'yes' WHEN o.highlight = 0 THEN 'no' END AS highlight_label,
         d.delivery_id, d.delivery_name, s.recipient_id, r.job_title, r.segment_code, r.segment_label, r.region_name,
         d.link_label, d.click_type, st.failure_reason
  FROM ops o
  JOIN dels d ON o.operation_id = d.campaign_id
  JOIN snd s ON d.delivery_id = s.delivery_id AND d.tracking_url_id = s.url_id
  LEFT JOIN mail_statuses st ON st.message_id = s.message_id
  JOIN rec r ON r.recipient_id = s.recipient_id
),
w AS (SELECT *, count(link_label) OVER (PARTITION BY delivery_id, recipient_id) AS n FROM j),
g AS (
  SELECT operation_id, operation_name, operation_label, operation_type, created_at, highlight_label,
         delivery_id, delivery_name, recipient_id, job_title, segment_code, segment_label, region_name,
         link_label, click_type, n,
         count(*) AS k_rows,
         count(*) FILTER (WHERE failure_reason = 0) AS k_del,
         count(*) FILTER (WHERE click_type = 1) AS k_open,
         count(*) FILTER (WHERE click_type = 2) AS k_click,
         count(*) FILTER (WHERE click_type = 3) AS k_unsub
  FROM w
  GROUP BY ALL
)
SELECT operation_id, operation_name, operation_label, operation_type, created_at, highlight_label,
       delivery_id, delivery_name, recipient_id, job_title, segment_code, segment_label, region_name,
       link_label, click_type,
       CASE WHEN n > 0 THEN 1.0::DOUBLE / n END AS targeted,
       CASE WHEN n > 0 THEN k_del::DOUBLE / n WHEN k_del = k_rows THEN NULL ELSE 0.0 END AS delivered,
       CASE WHEN n > 0 THEN k_open::DOUBLE / n WHEN k_open = k_rows THEN NULL ELSE 0.0 END AS opened,
       CASE WHEN n > 0 THEN k_click::DOUBLE / n WHEN k_click = k_rows THEN NULL ELSE 0.0 END AS clicked,
       CASE WHEN n > 0 THEN k_unsub::DOUBLE / n WHEN k_unsub = k_rows THEN NULL ELSE 0.0 END AS unsubscribed
FROM g
