SELECT flight_id, provider, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days, count(DISTINCT creative_id) AS n_creatives,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(impressions) FILTER (creative_id IS NULL), 0)::BIGINT AS fallback_impressions,
       CASE WHEN sum(impressions) > 0 THEN coalesce(sum(clicks), 0) / sum(impressions) END AS click_rate
FROM delivery_by_flight_creative_day
WHERE is_deleted = false
GROUP BY flight_id, provider
