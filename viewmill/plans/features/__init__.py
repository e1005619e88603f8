"""Churn feature engineering: construction, cleaning, scaling and ranking."""
