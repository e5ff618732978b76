"""Reports on the people table."""
