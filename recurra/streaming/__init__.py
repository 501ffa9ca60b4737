"""Structured Streaming jobs over arriving ledger files, with checkpointed state."""
