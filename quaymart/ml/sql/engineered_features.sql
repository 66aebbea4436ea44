SELECT * EXCLUDE (origin) FROM engineered_items WHERE origin = 'mart'
