"""Payroll: salary reconciliation, required fields, bank accounts and corrections."""
