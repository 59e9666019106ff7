-- Service and offer page views, two branches concatenated (reference SQL for service_usage_mart).
SELECT visit_id, page_title, seconds_spent, url, visit_day, event_kind,
       split_part(substr(url, instr(url, '/services/') + 10), '-', 1) AS service_name,
       'digital service' AS service_category
FROM site_actions
WHERE event_kind = 'action' AND contains(url, '/services/')
UNION ALL
SELECT visit_id, page_title, seconds_spent, url, visit_day, event_kind,
       trim(page_title) AS service_name,
       'offer' AS service_category
FROM site_actions
WHERE event_kind = 'action' AND content_type = 'offer'
