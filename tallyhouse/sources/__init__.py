"""Readers for the raw tables and for uploaded CSV files."""
