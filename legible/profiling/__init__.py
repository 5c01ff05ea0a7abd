"""Data profiling for reference columns: links, keys and match rates."""
