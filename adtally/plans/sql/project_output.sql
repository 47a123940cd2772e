SELECT li_code, date, substr(li_code, 4) AS flight_id, CAST(creative_rtb_id AS VARCHAR) AS creative_id,
       impressions, clicks, 'doubleclick' AS provider, time_zone,
       TIMESTAMP '2025-08-01' AS updated_at, false AS is_deleted
FROM ${union_branches}
