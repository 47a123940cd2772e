SELECT m.li_code, m.creative_rtb_id, m.vendor, m.vendor_id, d.report_date AS date
FROM ${active_maps} m
JOIN calendar d ON d.report_date BETWEEN m.date_start AND m.date_end
SEMI JOIN alignment_conflicts c
  ON c.li_code = m.li_code AND c.li_code_2 = m.li_code AND d.report_date BETWEEN c.date_start AND c.date_end
