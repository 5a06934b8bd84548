"""Structured Streaming jobs that incrementally update stored tables as events and files arrive."""
