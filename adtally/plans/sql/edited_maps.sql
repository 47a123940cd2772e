-- The mappings with the last edit of each key in place.
SELECT * EXCLUDE (edit_id, edited_at)
FROM (SELECT * FROM maps UNION ALL BY NAME SELECT * FROM map_edits)
QUALIFY row_number() OVER (
    PARTITION BY li_code, creative_rtb_id, date_start, date_end, vendor, vendor_id ORDER BY edit_id DESC NULLS LAST
) = 1
