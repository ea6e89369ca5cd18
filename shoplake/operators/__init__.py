"""Reusable DataFrame operators: constraint checks, typed loading, publishing and graphs."""
