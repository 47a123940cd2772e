SELECT * EXCLUDE (grain, creative_rtb_id) FROM ${union_branches} WHERE grain = 'fallback'
