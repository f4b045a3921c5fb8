"""Structured Streaming jobs that resume from checkpoints."""
