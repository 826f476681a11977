"""Reusable DataFrame operators: ordinals, lags, reshaping, fuzzy joins, graphs."""
