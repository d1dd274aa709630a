SELECT address, bytecode FROM (SELECT DISTINCT address, bytecode, spelling FROM clean_contracts)
