"""Resolve opaque ids in tables to human-readable labels with Apache Spark."""

from legible.audits.acceptance import Acceptance
from legible.jobs.refresh import Refresh, refresh
from legible.jobs.stages import Stages
from legible.operators.display import display_table
from legible.operators.routes import Hop, Route, follow
from legible.plans.metadata import Metadata
from legible.plans.resolution import plan_routes
from legible.settings import Settings
from legible.sources.stores import CatalogStore, FolderStore, FrameSource

__all__ = [
    "Acceptance",
    "CatalogStore",
    "FolderStore",
    "FrameSource",
    "Hop",
    "Metadata",
    "Refresh",
    "Route",
    "Settings",
    "Stages",
    "display_table",
    "follow",
    "plan_routes",
    "refresh",
]
