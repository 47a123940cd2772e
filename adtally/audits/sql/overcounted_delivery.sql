WITH weighted AS (
    SELECT ad_id, placement_id, campaign_id, date, impressions, clicks, count(*) AS weight
    FROM ${counted_facts} GROUP BY ALL
)
SELECT placement_id, date, count(*) AS n_facts, max(weight) AS max_weight,
       coalesce(sum((weight - 1) * impressions), 0)::BIGINT AS excess_impressions,
       coalesce(sum((weight - 1) * clicks), 0)::BIGINT AS excess_clicks
FROM weighted
WHERE weight > 1
GROUP BY ALL
