"""Reusable query patterns that operators use to handle data skew."""
