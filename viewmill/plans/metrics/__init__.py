"""Business reports and marts."""
