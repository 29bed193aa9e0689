"""Staging and auditing of xlsx files submitted by departments."""
