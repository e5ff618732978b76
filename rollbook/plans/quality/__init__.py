"""Data quality checks on stored and incoming values, and duplicate person detection."""
