"""Structured Streaming jobs that incrementally update stored tables and the tag topic as logs arrive."""
