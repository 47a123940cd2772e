SELECT r.processing_id_type, r.processing_id, m.vendor_id, min(m.date_start) AS min_date, max(m.date_end) AS max_date
FROM ${requested_ids} r
JOIN maps m ON substr(m.li_code, 4) = r.flight_id
WHERE r.processing_id_type = 'flight_id' OR m.li_code = r.processing_id
GROUP BY ALL
