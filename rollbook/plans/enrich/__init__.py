"""Fetch gender predictions from the name service and monitor its health."""
