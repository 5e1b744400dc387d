"""Typed table scans, raw message decoding and table storage."""
