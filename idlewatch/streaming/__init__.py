"""Structured Streaming jobs: the stateful sessionizer, gap sessions and idempotent sinks."""
