"""DataFrame transformations, grouped by domain. Chain them with ``DataFrame.transform``."""
