"""Batch jobs composed from the operators and the model."""
