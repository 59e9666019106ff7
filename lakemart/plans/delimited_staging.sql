-- Control-A staged lines of the recipients table.
SELECT concat_ws(chr(1),
  coalesce(regexp_replace(recipient_id, '[\x01\r\n]', '', 'g'), '\N'),
  coalesce(regexp_replace(email, '[\x01\r\n]', '', 'g'), '\N'),
  coalesce(regexp_replace(job_title, '[\x01\r\n]', '', 'g'), '\N'),
  coalesce(regexp_replace(segment_code, '[\x01\r\n]', '', 'g'), '\N'),
  coalesce(regexp_replace(segment_label, '[\x01\r\n]', '', 'g'), '\N'),
  coalesce(regexp_replace(region_name, '[\x01\r\n]', '', 'g'), '\N')) AS line
FROM mail_recipients
