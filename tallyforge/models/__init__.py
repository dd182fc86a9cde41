"""Classifier training, tuning and inference."""
