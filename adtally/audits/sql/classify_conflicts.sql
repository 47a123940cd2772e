SELECT li_code, count(*) FILTER (li_code_2 = li_code) AS n_within, count(*) FILTER (li_code_2 <> li_code) AS n_cross,
       count(*) FILTER (li_code_2 IS NULL) AS n_partnerless, n_within > 0 AND n_cross = 0 AS fallback_allowed
FROM alignment_conflicts
WHERE li_code IS NOT NULL
GROUP BY li_code
