"""Reusable distributed operators: hot-key-safe running totals, exact and
approximate percentiles, data-quality checks."""
