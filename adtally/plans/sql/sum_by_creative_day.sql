SELECT * EXCLUDE (grain) FROM ${union_branches} WHERE grain = 'creative'
