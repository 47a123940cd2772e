SELECT li_code, li_code_2, vendor, date_start, date_end,
       list_sort(list_distinct(flatten(list(creatives)))) AS creative_ids,
       list_sort(list(DISTINCT vendor_id)) AS vendor_ids
FROM ${overlapping_mappings}
GROUP BY ALL
