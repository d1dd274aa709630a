SELECT DISTINCT clean.* FROM clean_transactions WHERE broken_rules = 'value' AND clean.value = 0
