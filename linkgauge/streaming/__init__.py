"""Structured Streaming jobs that read poll files from a landing directory."""
