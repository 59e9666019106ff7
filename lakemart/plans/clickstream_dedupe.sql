-- One row per action: the earliest load (all columns kept).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY load_ts,
    site_id, visitor_id, visit_id, visit_day, visitor_type, visit_actions, visit_conversions, visit_seconds,
    referrer_type, referrer_name, campaign_id, campaign_name, event_kind, goal_name, url, page_title,
    page_position, seconds_spent, seconds_label, content_type, content_category, content_tag, programme, action_ts) AS rn
  FROM site_actions
) WHERE rn = 1
