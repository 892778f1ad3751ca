"""Structured Streaming jobs, all of which resume from a checkpoint."""
