"""Biased matrix factorisation: training, prediction, ranking and evaluation."""
