"""Structured Streaming jobs over file sources.

Results do not depend on micro-batch boundaries, arrival order or restarts. Data may arrive days
late and must still be counted, so no job uses a watermark to drop rows.

Each module ends with entry points taking `(spark, root, home)` that process the available files under
`root` and return the job's table. Calling one again with the same `home` resumes from its checkpoint.
"""
