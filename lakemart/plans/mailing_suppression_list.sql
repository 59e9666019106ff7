-- Addresses that unsubscribed or whose latest two messages failed.
WITH c AS (SELECT DISTINCT lower(trim(email, ' ')) AS address, recipient_id FROM mail_recipients WHERE trim(email, ' ') <> ''),
s AS (SELECT c.address, s.* FROM c JOIN mail_sends s USING (recipient_id)),
u AS (
  SELECT address, min(logged_at) AS unsubscribed_at FROM s
  WHERE EXISTS (SELECT 1 FROM mail_deliveries d WHERE d.delivery_id = s.delivery_id AND d.tracking_url_id = s.url_id AND d.click_type = 3)
  GROUP BY address
),
o AS (
  SELECT message_id, NOT bool_or(failure_reason = 0) AS failed FROM mail_statuses WHERE failure_reason IS NOT NULL GROUP BY message_id
),
m AS (SELECT address, message_id, min(logged_at) AS sent_at FROM s GROUP BY ALL),
l AS (
  SELECT address, failed, row_number() OVER (PARTITION BY address ORDER BY sent_at DESC, message_id DESC) AS rn FROM m JOIN o USING (message_id)
),
f AS (SELECT address FROM l WHERE rn <= 2 GROUP BY address HAVING count(*) = 2 AND bool_and(failed)),
n AS (SELECT address, count(*) AS recipients FROM c GROUP BY address)
SELECT n.address, u.unsubscribed_at, f.address IS NOT NULL AS failing, n.recipients
FROM n LEFT JOIN u USING (address) LEFT JOIN f ON f.address = n.address
WHERE u.address IS NOT NULL OR f.address IS NOT NULL
