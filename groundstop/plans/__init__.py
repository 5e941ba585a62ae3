"""Warehouse business logic as DataFrame transformations. Nothing here writes a table."""
