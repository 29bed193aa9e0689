"""Completeness checks for sports event records."""
