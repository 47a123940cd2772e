-- The late rows that are not quarantined.
SELECT * FROM late_delivery
WHERE import_record_id IS NOT NULL AND advertiser IS NOT NULL AND advertiser_id IS NOT NULL
  AND campaign IS NOT NULL AND campaign_id IS NOT NULL AND placement_id IS NOT NULL AND placement_rate IS NOT NULL
  AND ad_id IS NOT NULL AND site_keyname IS NOT NULL AND date IS NOT NULL
