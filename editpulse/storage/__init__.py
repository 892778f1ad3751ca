"""Utilities for storing and safely overwriting output and intermediate tables."""
