"""Schema definitions and readers for the source tables and the landing zone."""
