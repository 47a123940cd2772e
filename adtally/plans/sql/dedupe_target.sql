SELECT * FROM delivery_by_flight_creative_day
QUALIFY row_number() OVER (
    PARTITION BY date, flight_id, creative_id, provider, time_zone
    ORDER BY updated_at DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST, is_deleted NULLS LAST
) = 1
