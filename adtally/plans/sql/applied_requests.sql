-- The requests that take effect.
SELECT * FROM ${route_triggers} ANTI JOIN ${colliding_ids} USING (processing_id_type, processing_id)
