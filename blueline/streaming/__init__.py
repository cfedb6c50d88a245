"""Structured Streaming variants of the feed aggregations."""
