"""Structured Streaming jobs that pick up drops as they arrive."""
