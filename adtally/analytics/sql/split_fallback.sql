WITH delivered AS (SELECT li_code, creative_rtb_id, sum(impressions) AS total FROM ${sum_by_creative_day} GROUP BY ALL),
candidates AS (
    SELECT DISTINCT s.date, s.li_code, s.time_zone, s.impressions, m.creative_rtb_id
    FROM ${sum_by_flight_day} s
    JOIN ${active_maps} m ON m.li_code = s.li_code AND s.date BETWEEN m.date_start AND m.date_end
),
weighted AS (
    SELECT *, 1 + greatest(coalesce(total, 0), 0) AS weight
    FROM candidates LEFT JOIN delivered USING (li_code, creative_rtb_id)
)
SELECT date, li_code, time_zone, CAST(creative_rtb_id AS VARCHAR) AS creative_id,
       weight / sum(weight) OVER (PARTITION BY date, li_code, time_zone) AS share, share * impressions AS impressions
FROM weighted
