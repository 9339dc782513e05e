"""Structured Streaming jobs over the review feed: the deduplicated review
store, per-business counters and the message archive."""
