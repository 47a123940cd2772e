WITH shares AS (
    SELECT date, li_code, CAST(creative_rtb_id AS VARCHAR) AS creative_id, time_zone, import_record_id,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM ${counted_facts}
    GROUP BY ALL
)
SELECT *, (sum(impressions) OVER report_row)::BIGINT AS total_impressions,
       (sum(clicks) OVER report_row)::BIGINT AS total_clicks
FROM shares
WINDOW report_row AS (PARTITION BY date, li_code, creative_id, time_zone)
QUALIFY count(*) OVER report_row > 1
