"""Export a display table partitioned by tenant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, when

from legible.conventions import DOMAIN
from legible.functions.text import is_blank
from legible.sources.stores import TableStore

PARTITION_COLUMN = "tenant_folder"
QUARANTINE = "quarantine"


def tenant_folder(domain: str = DOMAIN) -> Column:
    """Return the partition value for a row's tenant. Rows with a blank tenant are quarantined.

    Tenant values are arbitrary strings and may not be valid directory names. IDs and other short
    lowercase names stay readable as ``id-<tenant>``; anything else becomes ``sha-<digest>``. This
    prevents collisions between tenants, even on case-insensitive file systems.
    """
    return (
        when(is_blank(domain), QUARANTINE)
        .when(col(domain).rlike(r"\A[a-z0-9_]{1,64}\z"), concat(lit("id-"), domain))
        .otherwise(concat(lit("sha-"), sha2(domain, 256)))
    )


def export_by_tenant(
    display_df: DataFrame, destination: TableStore, name: str
) -> DataFrame:
    """Overwrite the export ``name`` with all rows and columns of ``display_df`` and read it back.

    Rows are rebalanced rather than repartitioned to handle skew: small tenants get one file each,
    while a large tenant is split across many tasks.
    """
    rebalanced_df = display_df.withColumn(PARTITION_COLUMN, tenant_folder()).hint(
        "rebalance", PARTITION_COLUMN
    )
    return destination.write(name, rebalanced_df, partition_by=[PARTITION_COLUMN])
