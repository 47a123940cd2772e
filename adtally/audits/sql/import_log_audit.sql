WITH ids AS (
    SELECT id FROM import_records
    UNION SELECT import_record_id FROM import_metadata
    UNION SELECT import_record_id FROM raw_delivery
),
counted AS (
    SELECT ids.id AS import_record_id, logged.id IS NULL AS unlogged, vendor, status,
           (SELECT count(*) FROM import_metadata m WHERE m.import_record_id = ids.id) AS n_metadata,
           (SELECT count(*) FROM raw_delivery f WHERE f.import_record_id = ids.id) AS n_facts
    FROM ids LEFT JOIN import_records logged ON logged.id = ids.id
)
SELECT * EXCLUDE (unlogged),
       CASE WHEN unlogged THEN 'unlogged'
            WHEN vendor IS DISTINCT FROM 'doubleclick' AND n_metadata = 0 AND n_facts = 0 THEN 'other_vendor'
            WHEN vendor IS DISTINCT FROM 'doubleclick' THEN 'wrong_vendor'
            WHEN status IS DISTINCT FROM 'COMPLETE' THEN 'not_complete'
            WHEN n_metadata = 0 THEN 'no_metadata'
            WHEN n_metadata >= 2 THEN 'repeated_metadata'
            WHEN n_facts = 0 THEN 'no_facts'
            ELSE 'ok'
       END AS verdict
FROM counted
