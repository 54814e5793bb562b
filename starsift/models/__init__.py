"""Models trained on review data."""
