-- Daily page KPIs by traffic channel on the public site (reference SQL for page_mart).
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY load_ts) AS rn FROM site_actions
  ) WHERE rn = 1
),
r AS (
  SELECT visit_day, url,
    CASE WHEN page_position = 2 AND url <> 'https://www.civic-lender.example/' THEN 1 ELSE 0 END AS second_page,
    content_type,
    CASE WHEN event_kind = 'action' AND (coalesce(content_type IN ('news','press_release'), false) OR coalesce(content_tag = 'newsletter', false)) THEN 1 ELSE 0 END AS news,
    CASE WHEN event_kind = 'action' AND (coalesce(content_type = 'offer', false) OR programme IS NOT NULL) THEN 1 ELSE 0 END AS offer,
    CASE
      WHEN referrer_name = 'Search Engines' THEN 'organic search'
      WHEN referrer_name = 'Social Networks' THEN 'social'
      WHEN referrer_name = 'Direct Entry' THEN 'direct'
      WHEN referrer_name = 'Websites' THEN 'referral'
      WHEN referrer_name = 'Campaigns' AND (starts_with(campaign_name, 'ACS') OR starts_with(campaign_name, 'CMP')) THEN 'email campaign'
      WHEN referrer_name = 'Campaigns' AND campaign_name IS NOT NULL AND NOT (starts_with(campaign_name, 'ACS') OR starts_with(campaign_name, 'CMP') OR starts_with(campaign_name, 'newsletter')) THEN 'other campaign'
      ELSE 'other' END AS channel,
    referrer_name, visitor_id, visit_id, event_kind, goal_name, page_position,
    visit_actions, visit_conversions, seconds_spent
  FROM a
  WHERE event_kind IN ('action','goal') AND starts_with(url, 'https://www.civic-lender.example/')
)
SELECT visit_day, url, CAST(second_page AS INTEGER) AS second_page, content_type,
  CAST(news AS INTEGER) AS news, CAST(offer AS INTEGER) AS offer, channel, referrer_name,
  CAST(count(*) FILTER (WHERE event_kind = 'goal' AND goal_name IN ('contact_request','account_creation','weekly_news_signup','daily_news_signup','loan_request')) AS BIGINT) AS leads,
  CAST(count(*) FILTER (WHERE event_kind = 'action') AS BIGINT) AS views,
  CAST(count(DISTINCT CASE WHEN visit_actions = 1 AND visit_conversions = 0 THEN visit_id END) AS BIGINT) AS bounced_visits,
  CAST(count(DISTINCT visit_id) AS BIGINT) AS visits,
  CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
  CAST(sum(seconds_spent) AS DOUBLE) / CAST(count(seconds_spent) AS DOUBLE) AS avg_seconds,
  CAST(count(DISTINCT CASE WHEN page_position = 1 THEN visit_id END) AS BIGINT) AS entry_visits
FROM r
GROUP BY visit_day, url, second_page, content_type, news, offer, channel, referrer_name
