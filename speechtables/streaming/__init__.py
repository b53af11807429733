"""Structured Streaming jobs that incrementally update tables as model outputs and edits arrive."""
