"""Reports on the star schema and its source tables."""
