SELECT key_name, key_value, count(*) AS n_facts
FROM (
    SELECT 'placement_id' AS key_name, CAST(placement_id AS VARCHAR) AS key_value FROM raw_delivery
    UNION ALL SELECT 'campaign_id', CAST(campaign_id AS VARCHAR) FROM raw_delivery
    UNION ALL SELECT 'import_record_id', CAST(import_record_id AS VARCHAR) FROM raw_delivery
    UNION ALL SELECT 'site_keyname', site_keyname FROM raw_delivery
)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_delivery)
