"""Reusable DataFrame operators: tick cleaning, as-of lookups, ranking, lookups."""
