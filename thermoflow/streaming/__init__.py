"""Structured Streaming forms of the operators, with state carried across micro-batches."""
