"""Batch jobs that build and maintain stored tables."""
