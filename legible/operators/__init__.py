"""Transformations of record tables: lookups, versions, hierarchies and label resolution."""
