"""Skew-resistant DataFrame operators with no business logic."""
