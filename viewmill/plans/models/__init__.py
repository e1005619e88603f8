"""Model training, comparison, tuning and inference."""
