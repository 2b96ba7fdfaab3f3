"""Dataset splits, preprocessing, and card velocity and link features."""
