"""Reusable DataFrame operators, independent of any particular business table."""
