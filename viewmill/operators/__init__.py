"""Reusable DataFrame operators that are independent of the business tables."""
