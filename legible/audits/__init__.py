"""Data quality audits for refreshes, metadata and records. Issues are reported, never raised."""
