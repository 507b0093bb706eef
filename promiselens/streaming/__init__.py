"""Incremental versions of the load, fed by Structured Streaming micro-batches."""
