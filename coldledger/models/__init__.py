"""Dimensions, facts and marts, each defined as a DataFrame transformation."""
