"""Readers for each pipeline stage: feed, keyed stream, raw files and epoch directories."""
