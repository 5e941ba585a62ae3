"""Storage layout and commit protocol for the warehouse's Parquet tables."""
