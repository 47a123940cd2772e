WITH counted AS (SELECT * FROM delivery_by_flight_creative_day WHERE is_deleted = false AND provider = 'doubleclick'),
days AS (
    SELECT flight_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counted GROUP BY flight_id
),
daily AS (
    SELECT flight_id, date, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM days LEFT JOIN counted USING (flight_id, date) GROUP BY ALL
)
SELECT *, (sum(impressions) OVER so_far)::BIGINT AS running_impressions,
       (sum(impressions) OVER last_week)::BIGINT AS impressions_7d,
       CASE WHEN impressions_7d > 0 THEN sum(clicks) OVER last_week / impressions_7d END AS click_rate_7d
FROM daily
WINDOW so_far AS (PARTITION BY flight_id ORDER BY date),
       last_week AS (PARTITION BY flight_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
