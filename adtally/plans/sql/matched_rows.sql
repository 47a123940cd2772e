SELECT * FROM delivery_by_flight_creative_day s
SEMI JOIN ${refreshed_rows} e
  ON e.date = s.date AND e.flight_id = s.flight_id AND e.provider = s.provider
 AND e.creative_id IS NOT DISTINCT FROM s.creative_id AND e.time_zone IS NOT DISTINCT FROM s.time_zone
