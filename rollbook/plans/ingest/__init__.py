"""Fetch pages from the person service, inspect them and flatten them into rows."""
