-- Each lead with the visitor's latest referred visit of the 30 days before it.
WITH a AS (SELECT DISTINCT action_id, visitor_id, visit_id, event_kind, goal_name, referrer_type, campaign_name, action_ts FROM site_actions),
v AS (
  SELECT visitor_id, visit_id, action_ts AS start, referrer_type, campaign_name FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_id, visit_id ORDER BY action_ts, action_id) AS rn FROM a
  ) WHERE rn = 1 AND referrer_type <> 'direct'
),
l AS (
  SELECT action_id, visitor_id, goal_name, action_ts FROM a
  WHERE event_kind = 'goal' AND goal_name IN ('contact_request','account_creation','weekly_news_signup','daily_news_signup','loan_request')
)
SELECT action_id, visitor_id, goal_name, action_ts, credited_visit_id, referrer_type, campaign_name FROM (
  SELECT l.*, v.visit_id AS credited_visit_id, v.referrer_type, v.campaign_name,
         row_number() OVER (PARTITION BY l.action_id ORDER BY v.start DESC NULLS LAST, v.visit_id DESC) AS rn
  FROM l LEFT JOIN v ON v.visitor_id = l.visitor_id AND v.start <= l.action_ts AND v.start >= l.action_ts - INTERVAL 720 HOUR
) WHERE rn = 1
