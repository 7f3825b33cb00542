"""Structured Streaming jobs: the lake layers, running counts and start-time streams."""
