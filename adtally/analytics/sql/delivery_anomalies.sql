WITH daily AS (
    SELECT placement_id, date, sum(impressions)::BIGINT AS impressions
    FROM raw_delivery WHERE impressions IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT d.*, median(earlier.impressions)::DOUBLE AS baseline
    FROM daily d
    JOIN daily earlier ON earlier.placement_id = d.placement_id AND earlier.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT *, CASE WHEN impressions > 5 * baseline THEN 'spike' ELSE 'drop' END AS kind
FROM judged
WHERE baseline > 0 AND (impressions > 5 * baseline OR 10 * impressions < baseline)
