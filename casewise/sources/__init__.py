"""Readers for the case tables, raw file drops and plain CSV files."""
