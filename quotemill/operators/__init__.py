"""Reusable DataFrame operators: validation, cleaning and skew-resistant ordered computations."""
