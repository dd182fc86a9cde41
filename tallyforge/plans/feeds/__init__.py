"""Auditing and loading delivered CSV files."""
