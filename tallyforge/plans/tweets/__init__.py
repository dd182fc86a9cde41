"""Disaster tweets: cleaning, statistics, token encoding and classifiers."""
