-- Every ordered pair of active mappings that claim one placement on the same days for different ends.
SELECT a.li_code, b.li_code AS li_code_2, a.vendor, a.vendor_id, [a.creative_rtb_id, b.creative_rtb_id] AS creatives,
       greatest(a.date_start, b.date_start) AS date_start, least(a.date_end, b.date_end) AS date_end
FROM ${active_maps} a JOIN ${active_maps} b USING (vendor, vendor_id)
WHERE (a.li_code <> b.li_code OR a.creative_rtb_id <> b.creative_rtb_id)
  AND greatest(a.date_start, b.date_start) <= least(a.date_end, b.date_end)
