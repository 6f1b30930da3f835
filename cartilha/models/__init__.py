"""Trend, forecasting and clustering models for the municipal indicators."""
