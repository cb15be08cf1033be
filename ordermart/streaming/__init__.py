"""Structured Streaming versions of the revenue, person and cohort queries."""
