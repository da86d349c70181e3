"""Structured Streaming jobs that incrementally update tables as documents arrive."""
