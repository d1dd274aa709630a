"""Near-duplicate document detection and removal with b-bit MinHash."""
