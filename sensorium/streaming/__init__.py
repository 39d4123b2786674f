"""Structured Streaming forms of the operators: batch rules over micro-batches,
idempotent per-batch outputs, and runners that resume from a checkpoint."""
