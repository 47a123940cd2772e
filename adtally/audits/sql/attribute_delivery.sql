SELECT f.ad_id, f.placement_id, f.campaign_id, f.date, m.li_code, m.creative_rtb_id, m.vendor,
       CASE WHEN f.import_record_id NOT IN (SELECT import_record_id FROM import_metadata) THEN 'no_metadata'
            WHEN m.li_code IS NULL THEN 'unmapped'
            WHEN NOT EXISTS (SELECT 1 FROM alignment_conflicts c
                             WHERE c.li_code = m.li_code AND f.date BETWEEN c.date_start AND c.date_end) THEN 'creative'
            WHEN NOT EXISTS (SELECT 1 FROM alignment_conflicts c
                             WHERE c.li_code = m.li_code AND c.li_code_2 = m.li_code
                               AND f.date BETWEEN c.date_start AND c.date_end) THEN 'conflict'
            WHEN EXISTS (SELECT 1 FROM alignment_conflicts c
                         WHERE c.li_code = m.li_code AND c.li_code_2 <> m.li_code) THEN 'vetoed'
            WHEN f.date NOT IN (SELECT report_date FROM calendar) THEN 'off_calendar'
            ELSE 'fallback'
       END AS outcome,
       f.impressions, f.clicks
FROM raw_delivery f
LEFT JOIN ${active_maps} m
  ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
