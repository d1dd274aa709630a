SELECT clean.* FROM (SELECT DISTINCT clean, spelling FROM clean_transactions)
