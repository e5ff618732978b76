"""Data sources and sinks: files, tables, databases and the two web services."""
