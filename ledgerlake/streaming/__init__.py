"""Incremental jobs on Structured Streaming, all restartable from checkpoints."""
