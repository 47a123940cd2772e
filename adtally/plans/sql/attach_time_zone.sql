SELECT placement_id, date, time_zone, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM ${zoned_facts}
GROUP BY ALL
