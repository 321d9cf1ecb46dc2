"""Standardize raw rows, validate them against named data quality rules, and track every failure."""
