"""The end-to-end pipeline from raw extracts to the model report, and its configuration."""
