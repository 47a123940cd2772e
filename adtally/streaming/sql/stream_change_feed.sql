WITH good AS MATERIALIZED (SELECT * FROM ${judged_records} WHERE NOT stopped),
inserted AS MATERIALIZED (
    SELECT seq, batch_id, pos, e.* EXCLUDE (processing_id_type, processing_id)
    FROM good
    JOIN (WITH refresh_requests AS (SELECT * FROM good) SELECT * FROM ${expected_delivery_by_request}) e
    USING (processing_id_type, processing_id)
),
first_writes AS (SELECT date, flight_id, creative_id, time_zone, min(seq) AS seq FROM inserted GROUP BY ALL),
-- A stored row is there until its key is first written, and a written key from then on.
lifetimes AS (
    SELECT s.date, s.flight_id, s.creative_id, s.time_zone, 0 AS since, coalesce(w.seq, 1e18) AS until
    FROM delivery_by_flight_creative_day s
    LEFT JOIN first_writes w ON w.date = s.date AND w.flight_id = s.flight_id
     AND w.creative_id IS NOT DISTINCT FROM s.creative_id AND w.time_zone IS NOT DISTINCT FROM s.time_zone
    WHERE s.provider = 'doubleclick'
    UNION ALL
    SELECT *, 1e18 FROM first_writes
),
sweeps AS (
    SELECT seq, batch_id, pos,
           CASE processing_id_type WHEN 'li_code' THEN substr(processing_id, 4)
                                   WHEN 'flight_id' THEN processing_id END AS flight_id
    FROM good
)
SELECT batch_id, pos, 'inserted' AS action, * EXCLUDE (seq, batch_id, pos) FROM inserted
UNION ALL BY NAME
SELECT t.batch_id, t.pos, 'deleted' AS action, r.date, r.flight_id, r.creative_id
FROM sweeps t
JOIN lifetimes r ON r.flight_id = t.flight_id AND t.seq > r.since AND t.seq <= r.until
ANTI JOIN inserted i ON i.seq = t.seq AND i.date = r.date
 AND i.creative_id IS NOT DISTINCT FROM r.creative_id AND i.time_zone IS NOT DISTINCT FROM r.time_zone
