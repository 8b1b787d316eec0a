"""Scoring, imputation, forecasting and clustering models for studies and sponsors."""
