"""Readers and writers for business tables, workbooks, CSV files, working folders and persisted state."""
