"""Stroke risk: patient features, model search and scoring."""
