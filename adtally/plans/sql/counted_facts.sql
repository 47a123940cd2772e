-- One row for each time that a fact counts in the report; no creative means a flight total.
SELECT f.*, m.li_code, m.vendor, m.creative_rtb_id
FROM ${zoned_facts} f
JOIN ${active_maps} m ON m.vendor_id = f.vendor_id AND f.date BETWEEN m.date_start AND m.date_end
ANTI JOIN alignment_conflicts c ON c.li_code = m.li_code AND f.date BETWEEN c.date_start AND c.date_end
UNION ALL
SELECT f.*, d.li_code, d.vendor, NULL
FROM ${zoned_facts} f
JOIN ${distinct_placement_days} d ON d.vendor_id = f.vendor_id AND d.date = f.date
