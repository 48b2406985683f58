"""Structured Streaming jobs that update persisted results exactly once, even across restarts."""
