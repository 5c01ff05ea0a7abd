"""Batch jobs that write tables: the refresh and its stages, incremental updates and exports."""
