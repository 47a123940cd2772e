SELECT 'raw_delivery' AS table_name, 'negative_count' AS rule, count(*) AS n_rows
FROM raw_delivery WHERE impressions < 0 OR clicks < 0
UNION ALL SELECT 'raw_delivery', 'clicks_over_impressions', count(*) FROM raw_delivery WHERE clicks > impressions
UNION ALL SELECT 'raw_delivery', 'no_metadata', count(*) FROM raw_delivery
          ANTI JOIN import_metadata USING (import_record_id)
UNION ALL SELECT 'late_delivery', 'null_key', count(*) FROM late_delivery
          WHERE ad_id IS NULL OR placement_id IS NULL OR campaign_id IS NULL OR date IS NULL
UNION ALL SELECT 'late_delivery', 'repeated_key', count(*) FROM late_delivery a
          WHERE 1 < (SELECT count(*) FROM late_delivery b WHERE b.ad_id = a.ad_id AND b.placement_id = a.placement_id
                                                            AND b.campaign_id = a.campaign_id AND b.date = a.date)
UNION ALL SELECT 'import_metadata', 'repeated_key', count(*) FROM import_metadata a
          WHERE 1 < (SELECT count(*) FROM import_metadata b WHERE b.import_record_id = a.import_record_id)
UNION ALL SELECT 'import_metadata', 'null_zone', count(*) FROM import_metadata WHERE report_time_zone IS NULL
UNION ALL SELECT 'maps', 'reversed_range', count(*) FROM maps WHERE date_start > date_end
UNION ALL SELECT 'maps', 'null_flag', count(*) FROM maps WHERE is_deleted IS NULL
UNION ALL SELECT 'maps', 'odd_code', count(*) FROM maps WHERE NOT regexp_full_match(li_code, 'LI-[0-9]+')
UNION ALL SELECT 'alignment_conflicts', 'reversed_range', count(*) FROM alignment_conflicts WHERE date_start > date_end
UNION ALL SELECT 'alignment_conflicts', 'null_range', count(*) FROM alignment_conflicts
          WHERE date_start IS NULL OR date_end IS NULL
UNION ALL SELECT 'alignment_conflicts', 'null_code', count(*) FROM alignment_conflicts
          WHERE li_code IS NULL OR li_code_2 IS NULL
