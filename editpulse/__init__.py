"""Live and historical analytics of wiki page edits on Apache Spark."""

__version__ = "0.1.0"
