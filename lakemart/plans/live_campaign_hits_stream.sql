-- Link hits (exact repeated sends once) and distinct recipients per delivery, hour and click type.
WITH s AS (SELECT DISTINCT delivery_id, recipient_id, message_id, url_id, logged_at FROM mail_sends),
d AS (SELECT DISTINCT delivery_id, tracking_url_id, click_type FROM mail_deliveries)
SELECT s.delivery_id, date_trunc('hour', s.logged_at) AS hour, d.click_type,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT s.recipient_id) AS BIGINT) AS recipients
FROM s LEFT JOIN d ON d.delivery_id = s.delivery_id AND d.tracking_url_id = s.url_id
GROUP BY ALL
