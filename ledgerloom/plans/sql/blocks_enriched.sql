SELECT * EXCLUDE (broken_rules) FROM enriched_blocks
