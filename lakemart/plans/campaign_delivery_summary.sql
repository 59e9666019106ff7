-- Per delivery: messages, delivered messages and distinct openers, clickers, unsubscribers.
WITH dels AS (SELECT DISTINCT delivery_id, tracking_url_id, click_type FROM mail_deliveries),
snd AS (SELECT DISTINCT delivery_id, recipient_id, message_id, url_id FROM mail_sends),
ok AS (SELECT DISTINCT message_id FROM mail_statuses WHERE failure_reason = 0),
h AS (
  SELECT s.delivery_id, s.message_id, s.recipient_id, d.click_type
  FROM snd s LEFT JOIN dels d ON s.delivery_id = d.delivery_id AND s.url_id = d.tracking_url_id
)
SELECT delivery_id,
       CAST(count(DISTINCT message_id) AS BIGINT) AS messages,
       CAST(count(DISTINCT CASE WHEN message_id IN (SELECT message_id FROM ok) THEN message_id END) AS BIGINT) AS delivered,
       CAST(count(DISTINCT CASE WHEN click_type = 1 THEN recipient_id END) AS BIGINT) AS opened,
       CAST(count(DISTINCT CASE WHEN click_type = 2 THEN recipient_id END) AS BIGINT) AS clicked,
       CAST(count(DISTINCT CASE WHEN click_type = 3 THEN recipient_id END) AS BIGINT) AS unsubscribed
FROM h GROUP BY delivery_id
