"""Starloom builds a validated star-schema warehouse from operational tables with PySpark."""

__version__ = "0.1.0"
