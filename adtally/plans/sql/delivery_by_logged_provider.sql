SELECT date, substr(li_code, 4) AS flight_id, CAST(creative_rtb_id AS VARCHAR) AS creative_id,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, f.vendor AS provider, time_zone,
       TIMESTAMP '2025-08-01' AS updated_at, false AS is_deleted
FROM ${counted_facts} f
JOIN import_records logged ON logged.id = f.import_record_id AND logged.vendor = f.vendor
GROUP BY date, li_code, creative_rtb_id, f.vendor, time_zone
