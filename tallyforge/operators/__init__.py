"""DataFrame operators. Each takes a DataFrame first, for use with ``DataFrame.transform``."""
