"""Approximate queries with documented error bounds, using sketches whose size is independent of the data."""
