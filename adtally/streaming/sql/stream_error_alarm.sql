SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(earlier) AS window_start,
       count(*) AS n_records, count(error) AS n_bad,
       count(DISTINCT batch_id) FILTER (error IS NOT NULL) AS n_bad_batches
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${decoded_records})
GROUP BY ALL
HAVING count(error) >= 3
