WITH known AS (SELECT report_date AS day FROM calendar UNION SELECT date FROM raw_delivery),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM known)
SELECT day AS report_date,
       day NOT IN (SELECT report_date FROM calendar) AS added,
       (SELECT count(*) FROM raw_delivery WHERE date = day) AS n_facts
FROM days
