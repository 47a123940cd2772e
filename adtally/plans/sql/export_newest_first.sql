SELECT row_number() OVER (
           ORDER BY date DESC, flight_id, creative_id, time_zone NULLS FIRST,
                    impressions NULLS FIRST, clicks NULLS FIRST
       ) AS row_no,
       date, flight_id, creative_id, time_zone, impressions, clicks
FROM ${creative_delivery}
