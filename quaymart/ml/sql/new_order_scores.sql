SELECT * EXCLUDE (origin) FROM item_scores WHERE origin = 'new'
