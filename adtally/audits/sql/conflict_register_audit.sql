WITH real_days AS (
    SELECT DISTINCT li_code, li_code_2, report_date, true AS is_real
    FROM ${overlapping_mappings} JOIN calendar ON report_date BETWEEN date_start AND date_end
),
listed_days AS (
    SELECT DISTINCT li_code, li_code_2, report_date, true AS is_listed
    FROM alignment_conflicts JOIN calendar ON report_date BETWEEN date_start AND date_end
    WHERE li_code IS NOT NULL AND li_code_2 IS NOT NULL
)
SELECT li_code, li_code_2, count(*) FILTER (is_real AND is_listed) AS n_confirmed,
       count(*) FILTER (is_listed IS NULL) AS n_unlisted, count(*) FILTER (is_real IS NULL) AS n_outdated
FROM real_days FULL JOIN listed_days USING (li_code, li_code_2, report_date)
GROUP BY ALL
