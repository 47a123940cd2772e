-- Each step keeps, per line item, the first way in which it was reached.
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT a.li_code, b.li_code AS other FROM ${active_maps} a JOIN ${active_maps} b USING (vendor, vendor_id)
),
reached (li_code, hops, source_code) USING KEY (li_code) AS (
    SELECT DISTINCT li_code, 0, li_code FROM map_edits
    UNION ALL
    SELECT n.other, min(r.hops) + 1, min(r.source_code)
    FROM reached r
    JOIN neighbours n ON n.li_code = r.li_code
    ANTI JOIN recurring.reached seen ON seen.li_code = n.other
    GROUP BY n.other
)
SELECT * FROM reached
