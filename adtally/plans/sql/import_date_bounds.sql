SELECT import_record_id, CAST(placement_id AS VARCHAR) AS vendor_id,
       min(date) AS min_date, max(date) AS max_date, count(*) AS n_facts
FROM raw_delivery
GROUP BY ALL
