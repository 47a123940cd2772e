SELECT date_trunc('month', date)::DATE AS month_start,
       (3 - grouping(advertiser_id) - grouping(campaign_id) - grouping(site_keyname))::INTEGER AS depth,
       advertiser_id, campaign_id, site_keyname, count(*) AS n_facts, count(DISTINCT placement_id) AS n_placements,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM raw_delivery
GROUP BY month_start, ROLLUP (advertiser_id, campaign_id, site_keyname)
