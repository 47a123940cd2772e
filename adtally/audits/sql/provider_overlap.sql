WITH daily AS (
    SELECT flight_id, date, provider, coalesce(sum(impressions), 0) AS impressions
    FROM delivery_by_flight_creative_day WHERE is_deleted = false GROUP BY ALL
)
SELECT flight_id, other.provider, count(*) AS n_days,
       sum(other.impressions)::BIGINT AS provider_impressions, sum(main.impressions)::BIGINT AS main_impressions,
       CASE WHEN main_impressions > 0 THEN provider_impressions / main_impressions END AS ratio
FROM daily other JOIN daily main USING (flight_id, date)
WHERE main.provider = 'doubleclick' AND other.provider <> 'doubleclick'
GROUP BY flight_id, other.provider
