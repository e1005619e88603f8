"""Staging models, the star schema and enriched copies of the raw tables."""
