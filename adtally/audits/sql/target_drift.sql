WITH fresh AS (
    SELECT flight_id, json_array(date, creative_id, time_zone)::VARCHAR AS key,
           count(*) AS n, min(json_array(impressions, clicks)::VARCHAR) AS counts
    FROM ${expected_delivery} GROUP BY ALL
),
kept AS (
    SELECT flight_id, json_array(date, creative_id, time_zone)::VARCHAR AS key,
           count(*) AS n, min(json_array(impressions, clicks)::VARCHAR) AS counts
    FROM delivery_by_flight_creative_day WHERE provider = 'doubleclick' AND is_deleted = false GROUP BY ALL
),
classes AS (
    SELECT flight_id, CASE WHEN fresh.n > 1 OR kept.n > 1 THEN 'repeated'
                           WHEN kept.n IS NULL THEN 'missing'
                           WHEN fresh.n IS NULL THEN 'stale'
                           WHEN fresh.counts = kept.counts THEN 'same'
                           ELSE 'changed' END AS drift
    FROM fresh FULL JOIN kept USING (flight_id, key)
)
SELECT flight_id, count(*) FILTER (drift = 'repeated') AS n_repeated, count(*) FILTER (drift = 'missing') AS n_missing,
       count(*) FILTER (drift = 'stale') AS n_stale, count(*) FILTER (drift = 'same') AS n_same,
       count(*) FILTER (drift = 'changed') AS n_changed
FROM classes
GROUP BY ALL
