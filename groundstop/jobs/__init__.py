"""Batch jobs that load and maintain a warehouse. Each is safe to retry after a failure."""
