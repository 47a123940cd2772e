SELECT m.vendor, m.vendor_id, m.li_code, report_date, count(*) AS n_mappings,
       count(DISTINCT creative_rtb_id) AS n_creatives, d.date IS NOT NULL AS is_fallback
FROM ${active_maps} m
JOIN calendar ON report_date BETWEEN date_start AND date_end
LEFT JOIN ${distinct_placement_days} d
  ON d.vendor = m.vendor AND d.vendor_id = m.vendor_id AND d.li_code = m.li_code AND d.date = report_date
GROUP BY ALL
