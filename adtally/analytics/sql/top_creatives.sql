WITH sums AS (
    SELECT flight_id, creative_id, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM delivery_by_flight_creative_day
    WHERE is_deleted = false AND provider = 'doubleclick' AND creative_id IS NOT NULL
    GROUP BY ALL
)
SELECT flight_id,
       row_number() OVER (PARTITION BY flight_id ORDER BY clicks DESC, impressions, creative_id)::INTEGER AS place,
       creative_id, impressions, clicks
FROM sums
QUALIFY place <= 3
