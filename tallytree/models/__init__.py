"""Forecasting models that are fitted and scored for a whole panel of series at once."""
