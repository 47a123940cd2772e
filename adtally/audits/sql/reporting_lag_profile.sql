WITH loads AS (SELECT import_record_id, min(imported_at)::DATE AS load_day FROM import_metadata GROUP BY ALL),
lags AS (
    SELECT date_trunc('month', date)::DATE AS month_start, (load_day - date)::INTEGER AS lag_days, impressions,
           cume_dist() OVER (PARTITION BY month_start ORDER BY lag_days) AS share_loaded
    FROM raw_delivery JOIN loads USING (import_record_id)
    WHERE load_day IS NOT NULL
)
SELECT month_start, lag_days, count(*) AS n_facts, coalesce(sum(impressions), 0)::BIGINT AS impressions, share_loaded
FROM lags
GROUP BY ALL
