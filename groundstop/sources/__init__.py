"""Readers for source files and raw tables."""
