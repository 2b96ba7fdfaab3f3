"""Train, tune, save and apply fraud models."""
