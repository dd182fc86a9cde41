"""Reports on logged predictions and logged training runs."""
