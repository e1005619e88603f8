"""Experiments, associations, forecasts and curve fits."""
