"""Scores documents for toxicity with calibrated gradient-boosted trees over dense features."""
