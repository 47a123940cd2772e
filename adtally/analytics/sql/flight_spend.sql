WITH priced AS (
    SELECT (SELECT CASE WHEN count(DISTINCT substr(li_code, 4)) = 1 THEN min(substr(li_code, 4)) END
            FROM ${active_maps} m
            WHERE m.vendor_id = CAST(f.placement_id AS VARCHAR)
              AND f.date BETWEEN m.date_start AND m.date_end) AS flight_id,
           date_trunc('month', date)::DATE AS month_start,
           CASE upper(trim(placement_cost_structure, ' '))
               WHEN 'CPM' THEN placement_rate::DOUBLE * coalesce(impressions, 0) / 1000
               WHEN 'CPC' THEN placement_rate::DOUBLE * coalesce(clicks, 0)
           END AS cost
    FROM raw_delivery f
)
SELECT flight_id, month_start, count(*) AS n_facts, count(*) - count(cost) AS n_unpriced,
       coalesce(fsum(cost), 0) AS spend
FROM priced
GROUP BY ALL
