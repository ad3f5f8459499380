"""Structured Streaming variants of the transform and its running aggregates."""
