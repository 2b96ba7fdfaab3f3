"""Structured Streaming jobs that resume from their output directory without data loss or duplicates."""
