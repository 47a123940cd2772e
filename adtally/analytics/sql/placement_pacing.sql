WITH bookings AS (
    SELECT placement_id, placement_total_booked_units AS booked_units,
           placement_start_date AS first_day, placement_end_date AS last_day, max(date) OVER () AS today
    FROM raw_delivery
    QUALIFY row_number() OVER (PARTITION BY placement_id ORDER BY date DESC, ad_id DESC, campaign_id DESC) = 1
),
running AS (
    SELECT placement_id, date, impressions, sum(impressions) OVER (PARTITION BY placement_id ORDER BY date) AS so_far
    FROM raw_delivery
)
SELECT placement_id, booked_units, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       min(date) FILTER (booked_units > 0 AND so_far >= booked_units) AS filled_on,
       CASE WHEN booked_units > 0 AND first_day <= last_day AND first_day <= today
            THEN coalesce(sum(impressions), 0)
                 / (booked_units * ((least(last_day, today) - first_day + 1) / (last_day - first_day + 1)))
       END AS pace
FROM bookings JOIN running USING (placement_id)
GROUP BY placement_id, booked_units, first_day, last_day, today
