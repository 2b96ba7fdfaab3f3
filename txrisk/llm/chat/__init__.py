"""Format conversations with any chat template and compute their loss masks."""
