SELECT DISTINCT clean.*, broken_rules, if(broken_rules = '', 'loaded', 'quarantine') AS destination
FROM clean_transactions
