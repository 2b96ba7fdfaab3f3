"""Ingestion of raw extracts, CSV deliveries and label reports into validated tables."""
