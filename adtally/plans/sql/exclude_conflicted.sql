SELECT f.date, m.li_code, m.creative_rtb_id, f.time_zone, f.placement_id, f.impressions, f.clicks
FROM ${attach_time_zone} f
JOIN ${active_maps} m ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
ANTI JOIN alignment_conflicts c ON c.li_code = m.li_code AND f.date BETWEEN c.date_start AND c.date_end
