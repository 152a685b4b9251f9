"""Reusable DataFrame operators: aggregates, quantile bins, sampling, search, metrics."""
