"""Data quality reports on rows that are dropped, overwritten, duplicated or loaded incorrectly."""
