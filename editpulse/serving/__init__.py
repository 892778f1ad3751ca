"""Serving layer: queries that combine the all-time batch views with the live counts."""
