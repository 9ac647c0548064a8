"""Structured Streaming jobs over landed bronze batches."""
