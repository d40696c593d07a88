"""Readers: CSV by header name, typed CSV, file listings, HTML items, array files."""
