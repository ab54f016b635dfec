"""Models trained across all products."""
