SELECT li_code, outcome, count(*) AS n_facts, count(DISTINCT date) AS n_days,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM (SELECT DISTINCT * EXCLUDE (creative_rtb_id, vendor) FROM ${attribute_delivery})
WHERE outcome IN ('conflict', 'vetoed', 'off_calendar')
GROUP BY ALL
