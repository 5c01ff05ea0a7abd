"""User configuration for a refresh."""

import tomllib
from collections import Counter
from dataclasses import dataclass

from legible.conventions import FALLBACK_LABEL_COLUMNS, MAX_DEPTH, SCOPE_DEPTH


@dataclass(frozen=True)
class Settings:
    """Settings for one deployment, validated on creation before any job starts.

    Attributes:
        base_tables: Tables to build display tables for. Their order determines the manifest order.
        excluded_tables: Tables never to ingest, such as those the source denies access to.
        fallback_names: Label columns to try, in order, when the data dictionary flags none.
        inherit_depth: Number of ancestor levels that contribute reference fields to resolve.
        current_rows_only: Deduplicate tables to the latest version of each record before resolving.
        keep_references: Add ``<field>_display`` beside each reference instead of replacing it.
        source_schema: Source schema recorded in the manifest, for connectors that read it.
        destination_catalog: Destination catalog recorded in the manifest. If the destination is in
            a catalog, its actual catalog and schema are recorded, and this setting and
            ``destination_schema`` must match them if set.
        destination_schema: Destination schema recorded in the manifest.
    """

    base_tables: tuple[str, ...]
    excluded_tables: tuple[str, ...] = ()
    fallback_names: tuple[str, ...] = FALLBACK_LABEL_COLUMNS
    inherit_depth: int = SCOPE_DEPTH
    current_rows_only: bool = False
    keep_references: bool = False
    source_schema: str = "default"
    destination_catalog: str | None = None
    destination_schema: str | None = None

    def __post_init__(self) -> None:
        for setting in ("base_tables", "excluded_tables", "fallback_names"):
            names = getattr(self, setting)
            if isinstance(names, str) or not all(
                name and name.strip() for name in names
            ):
                raise ValueError(
                    f"{setting} must be a list of names that are not blank"
                )
            object.__setattr__(self, setting, tuple(names))
        if not self.base_tables:
            raise ValueError("base_tables is empty")
        if duplicates := [
            name for name, count in Counter(self.base_tables).items() if count > 1
        ]:
            raise ValueError(f"base tables are repeated: {duplicates}")
        if excluded := [
            name for name in self.base_tables if name in self.excluded_tables
        ]:
            raise ValueError(f"base tables are excluded: {excluded}")
        if not 0 <= self.inherit_depth <= MAX_DEPTH:
            raise ValueError(f"inherit_depth must lie between 0 and {MAX_DEPTH}")
        for setting in ("source_schema", "destination_catalog", "destination_schema"):
            if getattr(self, setting) == "":
                raise ValueError(f"{setting} is empty")

    def destination(self, namespace: tuple[str, str] | None = None) -> tuple[str, str]:
        """Return the catalog and schema to record in the manifest for a store in ``namespace``."""
        catalog, schema = namespace or ("spark_catalog", "default")
        configured = (
            self.destination_catalog or catalog,
            self.destination_schema or schema,
        )
        if namespace not in (None, configured):
            raise ValueError(
                f"the settings name the destination {configured}, but it is {namespace}"
            )
        return configured

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Read settings from a TOML file whose keys are the attribute names."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))
