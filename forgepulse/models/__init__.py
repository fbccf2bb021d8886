"""Scoring, forecasting and clustering models trained on the feature table."""
