"""A quality classifier that labels every line of a document as good or bad."""
