"""Readers for landing folders, reference CSV files and consolidated feed tables."""
