WITH uncovered AS (
    SELECT f.*, date - dense_rank() OVER (PARTITION BY placement_id ORDER BY date)::INTEGER AS run
    FROM raw_delivery f
    ANTI JOIN ${active_maps} m
      ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
)
SELECT placement_id, min(date) AS date_start, max(date) AS date_end, count(*) AS n_facts,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM uncovered
GROUP BY placement_id, run
