"""Graph algorithms over blocks and addresses.

All are implemented as iterative joins and aggregations. Results are checkpointed to shared storage
every few iterations, which keeps query plans short and limits recomputation after an executor is lost.
"""
