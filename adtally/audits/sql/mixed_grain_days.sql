SELECT date, flight_id, provider, time_zone, count(DISTINCT creative_id) AS n_creatives,
       coalesce(sum(impressions) FILTER (creative_id IS NULL), 0)::BIGINT AS flight_impressions,
       coalesce(sum(impressions) FILTER (creative_id IS NOT NULL), 0)::BIGINT AS creative_impressions
FROM delivery_by_flight_creative_day
WHERE is_deleted = false
GROUP BY ALL
HAVING count(creative_id) BETWEEN 1 AND count(*) - 1
