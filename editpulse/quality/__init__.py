"""Data quality audits for lost, duplicate, late and malformed records during ingestion."""
