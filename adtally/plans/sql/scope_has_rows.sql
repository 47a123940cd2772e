SELECT processing_id_type, processing_id, count(e.date) > 0 AS has_rows
FROM ${requested_ids}
LEFT JOIN ${expected_delivery_by_request} e USING (processing_id_type, processing_id)
GROUP BY ALL
