"""Shared storage for job outputs: scratch tables, write-once outputs, versioned tables and message sinks."""
