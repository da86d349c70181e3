"""Incremental extraction, JSON decoding and validation of raw shop documents."""
