SELECT import_record_id, li_code, creative_rtb_id, date_start, date_end, vendor, vendor_id
FROM ${import_date_bounds} JOIN ${active_maps} USING (vendor_id)
WHERE date_start <= max_date AND date_end >= min_date
