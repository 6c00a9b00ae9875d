"""Structured Streaming variants of the landing loads and silver counters."""
