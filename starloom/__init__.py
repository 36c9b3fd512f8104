"""Starloom builds, maintains, validates and reports on a star-schema sales warehouse with Spark."""

__version__ = "0.1.0"
