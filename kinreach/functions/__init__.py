"""Native column expressions (no UDFs) for text fields, log timestamps, activity buckets and tag formats."""
