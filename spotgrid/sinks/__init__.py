"""Sinks for price histories (files or a database) and report tables."""
