"""Data quality reports on the source data. Each takes `(spark, root)` and loads nothing into the warehouse."""
