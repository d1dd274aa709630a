"""Detect licence texts and licence notices by the digest of their canonical form."""
