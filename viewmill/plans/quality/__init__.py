"""Data quality gates, data contracts, profiling and drift reports."""
