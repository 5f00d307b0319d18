"""Structured Streaming jobs that update tables as events arrive."""
