"""Data quality: contract validation, key audits, profiling and reconciliation."""
