-- A run opens on a start day whose eve no conflict covers; each conflict belongs to the last such day.
WITH ranges AS (SELECT * FROM alignment_conflicts WHERE li_code IS NOT NULL AND date_start <= date_end),
openings AS (
    SELECT DISTINCT li_code, date_start FROM ranges r
    ANTI JOIN ranges eve ON eve.li_code = r.li_code AND r.date_start - 1 BETWEEN eve.date_start AND eve.date_end
)
SELECT r.li_code, o.date_start, max(r.date_end) AS date_end, count(*) AS n_conflicts
FROM ranges r ASOF JOIN openings o ON r.li_code = o.li_code AND r.date_start >= o.date_start
GROUP BY ALL
