"""Analytics tables and reports built from the ledger. Each job takes `(spark, root)`."""
