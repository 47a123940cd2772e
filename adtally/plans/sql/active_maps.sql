SELECT * FROM maps WHERE is_deleted = false
