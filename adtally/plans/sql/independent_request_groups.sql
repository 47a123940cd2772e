WITH RECURSIVE touched AS MATERIALIZED ${affected_flights},
links AS MATERIALIZED (SELECT DISTINCT a.flight_id, b.flight_id AS other FROM touched a JOIN touched b USING (seq)),
reachable (flight_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.flight_id, l.other FROM reachable r JOIN links l ON l.flight_id = r.other
),
first_requests AS (SELECT flight_id, min(seq) AS seq FROM touched GROUP BY ALL),
labels AS (
    SELECT r.flight_id, min(f.seq) AS group_seq
    FROM reachable r JOIN first_requests f ON f.flight_id = r.other GROUP BY ALL
)
SELECT DISTINCT seq, group_seq,
       count(DISTINCT seq) OVER (PARTITION BY group_seq) AS n_requests,
       count(DISTINCT flight_id) OVER (PARTITION BY group_seq) AS n_flights
FROM touched JOIN labels USING (flight_id)
