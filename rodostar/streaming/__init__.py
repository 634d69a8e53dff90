"""Structured Streaming versions of the cleansing and of two running aggregates."""
