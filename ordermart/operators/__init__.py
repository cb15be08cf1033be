"""Reusable DataFrame operators: ordered sequences, exact ranks, quality checks."""
