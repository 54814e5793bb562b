"""Structured Streaming jobs that update results incrementally as reviews arrive."""
