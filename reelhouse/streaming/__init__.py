"""Structured Streaming jobs: feed ingests, stateful reports and the movie upsert."""
