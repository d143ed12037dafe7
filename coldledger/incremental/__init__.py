"""Incremental jobs that merge new rows into stored tables one batch at a time."""
