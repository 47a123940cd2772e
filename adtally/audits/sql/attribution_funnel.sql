WITH best AS (
    SELECT * FROM ${attribute_delivery}
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, placement_id, campaign_id, date
        ORDER BY list_position(
            ['creative', 'fallback', 'off_calendar', 'vetoed', 'conflict', 'unmapped', 'no_metadata'], outcome
        )
    ) = 1
)
SELECT date, outcome, count(*) AS n_facts,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM best
GROUP BY ALL
