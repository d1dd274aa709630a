"""Readers for raw source data: date-partitioned tables, flat exports, and the entities they describe."""
