WITH verdicts AS MATERIALIZED ${judged_records}
SELECT batch_id, pos, data, coalesce(fault, 'skipped') AS reason,
       fault IS NULL AND NOT EXISTS (
           SELECT 1 FROM verdicts later
           WHERE later.seq > r.seq AND NOT later.stopped
             AND later.processing_id_type = r.processing_id_type AND later.processing_id = r.processing_id
       ) AS resend
FROM verdicts r
WHERE stopped
