"""Approximate queries over sketches that are far smaller than the full history."""
