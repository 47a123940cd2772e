SELECT f.date, d.li_code, f.time_zone, f.placement_id, f.impressions, f.clicks
FROM ${attach_time_zone} f
JOIN ${distinct_placement_days} d ON d.vendor_id = CAST(f.placement_id AS VARCHAR) AND d.date = f.date
