SELECT placement_id, date, count(*) AS n_facts, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM ${merge_late_delivery} SEMI JOIN ${complete_late_facts} USING (placement_id, date)
GROUP BY ALL
