WITH edited_maps AS MATERIALIZED ${edited_maps},
refresh_requests AS (
    SELECT DISTINCT edit_id AS seq, 'li_code' AS processing_id_type, li_code AS processing_id FROM map_edits
)
SELECT * FROM (WITH maps AS (SELECT * FROM edited_maps) SELECT * FROM ${apply_trigger_batch})
