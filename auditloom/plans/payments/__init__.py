"""Vendor payments: duplicates, requisitions, payment terms and delays."""
