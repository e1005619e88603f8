"""Structured Streaming jobs. Order-sensitive rules expect input files to land in event arrival order."""
