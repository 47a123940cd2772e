SELECT * FROM ${within_conflict_days} d
WHERE NOT EXISTS (SELECT 1 FROM alignment_conflicts c WHERE c.li_code = d.li_code AND c.li_code_2 <> d.li_code)
