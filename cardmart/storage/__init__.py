"""Storage layer for the warehouse's Parquet tables and intermediate results."""
