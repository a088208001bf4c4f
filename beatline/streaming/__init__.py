"""Structured Streaming jobs over the incident feed and their sinks."""
