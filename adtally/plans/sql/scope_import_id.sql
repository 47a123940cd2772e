SELECT processing_id, import_record_id, ad_id, placement_id, campaign_id, date, impressions, clicks
FROM raw_delivery
JOIN ${requested_ids} USING (import_record_id)
