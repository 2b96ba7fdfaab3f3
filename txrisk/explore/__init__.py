"""Exploratory data analysis: fraud rates by category and time, and column profiling."""
