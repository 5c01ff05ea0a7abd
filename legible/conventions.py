"""Naming conventions for the source ticketing system and this library's output tables."""

# The two metadata tables of an export.
REGISTRY = "sys_db_object"
DICTIONARY = "sys_dictionary"
METADATA_TABLES = (DICTIONARY, REGISTRY)

# System columns: record id, version, update timestamp, export timestamp and tenant.
ID = "sys_id"
VERSION = "sys_mod_count"
UPDATED_AT = "sys_updated_on"
EXPORTED_AT = "exported_at"
DOMAIN = "sys_domain"

# Fallback label columns, in priority order, for when the dictionary flags no display column.
FALLBACK_LABEL_COLUMNS = ("name", "u_name", "number")

# Inheritance depth: discovery traverses ten levels; labels and fields stop at the direct parent.
MAX_DEPTH = 10
SCOPE_DEPTH = 1

# Warn when a field's key-to-label match rate is below this percentage.
LOW_MATCH_RATE = 50

# Tables written by a refresh.
MANIFEST = "ingestion_manifest"
MAPPING = "display_value_mapping_table"
JOURNAL = "refresh_journal"
DELETION_CHANGES = "deletion_changes"


def display_name(name: str) -> str:
    """Return the name of the display table or column for a base table or field."""
    return f"{name}_display"


def display_comment(table: str) -> str:
    """Return the catalog comment for a base table's display table."""
    return f"Display values extracted for {table}"
