"""Data quality audits, profiling and reconciliation for the source and the warehouse."""
