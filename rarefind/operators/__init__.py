"""DataFrame transformations for cleaning, sampling, metrics and diagnostics."""
