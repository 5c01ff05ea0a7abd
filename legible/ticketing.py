"""Configuration and helpers for the standard ticketing export used by the predefined queries.

Operators and jobs do not depend on these names; they accept arbitrary tables and settings.
"""

from pyspark.sql import DataFrame, SparkSession

from legible.conventions import METADATA_TABLES
from legible.frames import Tables, open_tables
from legible.jobs.stages import Stages
from legible.operators.label_index import get_label_hops, label_index
from legible.plans.mapping import build_display_mapping
from legible.plans.metadata import Metadata
from legible.settings import Settings
from legible.sources.scratch import make_scratch_path
from legible.sources.stores import FolderStore

# Exported while being updated, so they can contain duplicates and multiple versions of a record.
VERSIONED_TABLES = (
    "task",
    "incident",
    "task_sla",
    "asmt_assessment_instance",
    "asmt_metric_result",
)
# Snapshots, with one row per record.
MASTER_TABLES = ("sys_user", "sys_user_group", "cmdb_ci", "core_company", "asmt_metric")
ENTITY_TABLES = VERSIONED_TABLES + MASTER_TABLES

# Target tables of common reference fields, for queries that use explicit paths instead of metadata.
FIELD_TARGETS = {
    "assigned_to": "sys_user",
    "assignment_group": "sys_user_group",
    "caller_id": "sys_user",
    "cmdb_ci": "cmdb_ci",
    "company": "core_company",
    "instance": "asmt_assessment_instance",
    "manager": "sys_user",
    "metric": "asmt_metric",
    "opened_by": "sys_user",
    "parent": "task",
    "support_group": "sys_user_group",
    "task": "task",
    "task_id": "task",
    "u_primary_sla": "task_sla",
}

SETTINGS = Settings(
    base_tables=(
        "asmt_metric_result",
        "asmt_assessment_instance",
        "incident",
        "task",
        "sys_user_group",
        "sys_user",
        "task_sla",
    ),
    excluded_tables=("sys_package",),
)


def open_export_store(spark: SparkSession, folder: str) -> FolderStore:
    """Open the export in ``folder``, exposing only its metadata and entity tables."""
    return FolderStore(spark, folder, only=METADATA_TABLES + ENTITY_TABLES)


def open_export_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the export's tables, each opened lazily on first access."""
    return open_export_store(spark, folder).tables()


def read_export_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a log stored alongside the export's tables."""
    return FolderStore(spark, folder).read(name)


def get_entity_tables(spark: SparkSession, tables: Tables) -> Tables:
    """Return the entity (non-metadata) tables of an export."""
    return open_tables(spark, tables, ENTITY_TABLES)


def read_export_metadata(spark: SparkSession, folder: str) -> Metadata:
    return Metadata.read(open_export_tables(spark, folder))


def build_export_label_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the label index for the entity tables of an export."""
    entity_tables = get_entity_tables(spark, tables)
    mapping = build_display_mapping(Metadata.read(tables), tables, list(entity_tables))
    return label_index(spark, tables, get_label_hops(mapping, entity_tables))


def create_empty_destination(spark: SparkSession) -> FolderStore:
    """Create a store in a new folder on shared storage for a predefined query's output."""
    return FolderStore(spark, make_scratch_path(spark, "destination"))


def build_export_stages(spark: SparkSession, folder: str) -> Stages:
    """Build stages that write to an empty destination and can each run directly on the export."""
    source = open_export_store(spark, folder)
    return Stages(
        create_empty_destination(spark), SETTINGS, source, landed=source.tables()
    )
