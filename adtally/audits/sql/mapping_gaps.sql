-- A gap opens after an end day whose morrow no mapping covers, and lasts until the next start.
WITH ranges AS (SELECT * FROM ${active_maps} WHERE date_start <= date_end),
openings AS (
    SELECT vendor, vendor_id, date_end + 1 AS gap_start FROM ranges r
    ANTI JOIN ranges cover
      ON cover.vendor = r.vendor AND cover.vendor_id = r.vendor_id
     AND r.date_end + 1 BETWEEN cover.date_start AND cover.date_end
)
SELECT vendor, vendor_id, gap_start, min(date_start) - 1 AS gap_end, min(date_start) - gap_start AS n_days
FROM openings JOIN ranges USING (vendor, vendor_id)
WHERE date_start > gap_start
GROUP BY vendor, vendor_id, gap_start
