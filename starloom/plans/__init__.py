"""Logical plans for the star schema: table definitions, dimensions, facts and user-defined star schemas."""
