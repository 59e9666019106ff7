-- Every send-log row exactly as often as it occurs.
SELECT delivery_id, recipient_id, message_id, url_id, logged_at FROM mail_sends
