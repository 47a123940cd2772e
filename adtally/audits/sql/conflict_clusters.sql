WITH RECURSIVE links (li_code, other) AS (
    SELECT li_code, li_code_2 FROM alignment_conflicts WHERE li_code <> li_code_2
    UNION
    SELECT li_code_2, li_code FROM alignment_conflicts WHERE li_code <> li_code_2
),
reachable (li_code, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.li_code, l.other FROM reachable r JOIN links l ON l.li_code = r.other
)
SELECT li_code, min(other) AS cluster_code, count(*) AS cluster_size FROM reachable GROUP BY ALL
