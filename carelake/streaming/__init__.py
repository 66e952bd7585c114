"""Structured Streaming jobs that process input as it arrives in landing folders."""
