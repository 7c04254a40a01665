"""Reconciliation methods that adjust base forecasts so each parent is the sum of its children."""
