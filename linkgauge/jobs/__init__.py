"""Batch jobs that write and validate tables and files, and are safe to rerun."""
