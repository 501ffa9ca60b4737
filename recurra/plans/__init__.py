"""The reports and queries, each composed from operators over the accounting tables."""
