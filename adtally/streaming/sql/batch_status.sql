WITH counts AS (
    SELECT batch_id, count(pos) AS n_records, count(pos) FILTER (NOT stopped) AS n_applied,
           first(fault ORDER BY pos) FILTER (fault IS NOT NULL) AS error
    FROM trigger_batches LEFT JOIN ${judged_records} USING (batch_id)
    GROUP BY batch_id
)
SELECT *, CASE WHEN error IS NULL THEN 'Successfully processed ' || n_records || ' records.'
               ELSE 'Failed to process ' || n_records || ' records' END AS status
FROM counts
