SELECT * EXCLUDE (broken_rules) FROM enriched_blocks WHERE broken_rules = ''
