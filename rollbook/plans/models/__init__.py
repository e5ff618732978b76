"""Models trained on the stored table."""
