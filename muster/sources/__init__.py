"""Schemas, readers and validation for the input tables."""
