"""Sales reporting, summaries and incremental table maintenance."""
