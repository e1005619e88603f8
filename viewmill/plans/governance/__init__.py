"""Privacy, lineage, table standards, costs and incidents."""
