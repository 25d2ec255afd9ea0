"""Declarative table definitions and export layouts shared by the loaders and validation checks."""
