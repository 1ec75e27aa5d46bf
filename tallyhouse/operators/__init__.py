"""Reusable, table-agnostic DataFrame operations."""
