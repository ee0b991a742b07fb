"""Structured Streaming jobs that incrementally update tables and reports from the feed."""
