"""Structured Streaming jobs that incrementally update output tables."""
