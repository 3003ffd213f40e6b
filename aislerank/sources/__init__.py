"""Readers for input data and writers for results, models and stored tables."""
