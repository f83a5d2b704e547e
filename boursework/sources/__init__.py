"""Data sources and sinks: table definitions, input folders and the store."""
