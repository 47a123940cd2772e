WITH coded AS (SELECT *, substr(li_code, 4) AS flight_id FROM ${active_maps}),
marked AS (
    SELECT *, count(DISTINCT li_code) OVER (PARTITION BY flight_id) AS n_codes,
           count(DISTINCT li_code) OVER (PARTITION BY flight_id, creative_rtb_id) AS n_users
    FROM coded
)
SELECT li_code, flight_id, n_codes, count(*) AS n_mappings,
       count(DISTINCT creative_rtb_id) FILTER (n_users > 1) AS n_shared_creatives
FROM marked
WHERE n_codes > 1
GROUP BY ALL
