"""Data quality: invariant checks, evidence reports and feed diagnostics."""
