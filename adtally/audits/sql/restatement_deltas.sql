SELECT campaign_id, date,
       count(*) FILTER (former.import_record_id IS NULL) AS n_new, count(former.import_record_id) AS n_changed,
       sum(coalesce(merged.impressions, 0)::BIGINT - coalesce(former.impressions, 0))::BIGINT AS impressions_delta,
       sum(coalesce(merged.clicks, 0)::BIGINT - coalesce(former.clicks, 0))::BIGINT AS clicks_delta
FROM ${merge_late_delivery} merged
LEFT JOIN raw_delivery former USING (ad_id, placement_id, campaign_id, date)
WHERE former.import_record_id IS NULL
   OR merged.impressions IS DISTINCT FROM former.impressions OR merged.clicks IS DISTINCT FROM former.clicks
GROUP BY ALL
