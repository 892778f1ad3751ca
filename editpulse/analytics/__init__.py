"""Exact analyses of pages, wikis and editors."""
