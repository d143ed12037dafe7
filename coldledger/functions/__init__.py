"""Scalar expressions for type parsing, payload hashing, date/time handling and decimal arithmetic."""
