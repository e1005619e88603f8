"""Data sources and sinks: raw tables, files, services and the warehouse."""
