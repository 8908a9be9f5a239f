"""Structured Streaming jobs that incrementally update tables and counts as extract rows arrive."""
