-- levenshtein counts bytes, so each non-ASCII character is first replaced by one that is no digit either.
WITH placements AS (SELECT DISTINCT placement_id, CAST(placement_id AS VARCHAR) AS text FROM raw_delivery),
ids AS (SELECT DISTINCT vendor_id FROM ${active_maps})
SELECT vendor_id, placement_id,
       levenshtein(regexp_replace(ltrim(trim(vendor_id, ' '), '0'), '[^[:ascii:]]', '?', 'g'), text)::INTEGER
           AS distance
FROM (SELECT * FROM ids WHERE vendor_id NOT IN (SELECT text FROM placements)),
     (SELECT * FROM placements WHERE text NOT IN (SELECT vendor_id FROM ids))
WHERE distance <= 1
