-- Recipients with salted SHA-256 e-mail digests.
SELECT recipient_id, CASE WHEN email IS NOT NULL THEN sha256('lake-salt-01' || email) END AS email,
       job_title, segment_code, segment_label, region_name
FROM mail_recipients
