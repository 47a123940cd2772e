SELECT ad_id, placement_id, campaign_id, date, import_record_id, impressions, clicks
FROM (SELECT * FROM raw_delivery UNION ALL SELECT * FROM ${complete_late_facts})
QUALIFY row_number() OVER (
    PARTITION BY ad_id, placement_id, campaign_id, date
    ORDER BY import_record_id DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST
) = 1
