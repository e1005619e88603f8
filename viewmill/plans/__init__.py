"""Batch jobs, grouped by the team that runs them. `viewmill.catalog` lists them all."""
