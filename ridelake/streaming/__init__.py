"""Structured Streaming jobs whose results do not depend on batch size, arrival order or restarts."""
