"""Metadata-driven planning: tables to load, their label columns, and fields to resolve."""
