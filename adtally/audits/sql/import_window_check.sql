WITH texts AS (SELECT start_date AS text FROM import_metadata UNION SELECT end_date FROM import_metadata),
readings AS (
    SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(text, '%Y-%m-%d')
                      WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(text, '%m/%d/%Y')
                 END::DATE AS day
    FROM texts
    WHERE NOT contains(text, '0000')
),
windows AS (
    SELECT DISTINCT import_record_id, opening.day AS window_start, closing.day AS window_end
    FROM import_metadata
    LEFT JOIN readings opening ON opening.text = start_date
    LEFT JOIN readings closing ON closing.text = end_date
)
SELECT import_record_id, window_start, window_end, count(date) AS n_facts,
       CASE WHEN window_start IS NOT NULL THEN count(*) FILTER (date < window_start) END AS n_before,
       CASE WHEN window_end IS NOT NULL THEN count(*) FILTER (date > window_end) END AS n_after
FROM windows LEFT JOIN raw_delivery USING (import_record_id)
GROUP BY import_record_id, window_start, window_end
