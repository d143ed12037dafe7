"""The metric catalogue, its parameters, and the query service."""
