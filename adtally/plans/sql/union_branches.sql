SELECT date, li_code, creative_rtb_id, time_zone,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       CASE WHEN creative_rtb_id IS NULL THEN 'fallback' ELSE 'creative' END AS grain
FROM ${counted_facts}
GROUP BY ALL
