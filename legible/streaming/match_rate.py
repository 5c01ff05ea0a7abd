"""Monitor the daily percentage of incoming references that resolve to a label."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from legible.conventions import ID, LOW_MATCH_RATE, UPDATED_AT, VERSION
from legible.frames import Tables
from legible.functions.references import extract_reference_key
from legible.functions.text import column, percentage
from legible.operators.routes import Route, resolve_keys
from legible.sources.keyed_table import KeyedTable
from legible.sources.scratch import materialize
from legible.streaming.arrivals import for_each_batch

METRIC_KEYS = ("update_day", "field")

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def monitor_match_rate(
    stream_df: DataFrame,
    routes: Sequence[Route],
    targets: Tables,
    metrics: KeyedTable,
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``key_count, label_count, match_rate, warned`` per day and field in ``metrics``.

    Each record version is counted once, on its update date, even if it is duplicated or late.
    That rules out a watermark: the query keeps every (ID, version) pair in a distributed,
    disk-backed state store.

    Args:
        metrics: A table keyed by ``METRIC_KEYS``. It must be used only with this checkpoint.
    """
    versions_df = stream_df.select(
        ID,
        VERSION,
        col(UPDATED_AT).cast("date").alias("update_day"),
        *(extract_reference_key(route.field).alias(route.field) for route in routes),
    ).dropDuplicates([ID, VERSION])

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, so read replayed batches too.
        batch_df = materialize(batch_df)
        if metrics.progress() != batch_id:
            metrics.upsert(
                _merge_counts(
                    _compute_daily_counts(batch_df, routes, targets), metrics.read()
                ),
                batch_id,
            )

    with _use_rocksdb_state_store(stream_df.sparkSession):
        return for_each_batch(
            versions_df, update_metrics, checkpoint_folder, trigger_interval
        )


def _compute_daily_counts(
    versions_df: DataFrame, routes: Sequence[Route], targets: Tables
) -> DataFrame:
    label_routes = {f"{route.field}_label": route for route in routes}
    keys_df = versions_df.withColumns(
        {name: column(route.field) for name, route in label_routes.items()}
    )
    count_structs = (
        struct(
            lit(route.field).alias("field"),
            count(column(route.field)).alias("key_count"),
            count(column(name)).alias("label_count"),
        )
        for name, route in label_routes.items()
    )
    return (
        resolve_keys(keys_df, label_routes, targets)
        .groupBy("update_day")
        .agg(array(*count_structs).alias("fields"))
        .select("update_day", inline("fields"))
    )


def _merge_counts(new_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Add a batch's counts to the existing metrics, which have only a few rows per day."""
    counts_df = (
        new_df
        if existing_df is None
        else new_df.unionByName(existing_df.select(*new_df.columns))
    )
    return (
        counts_df.groupBy(*METRIC_KEYS)
        .agg(
            F.sum("key_count").alias("key_count"),
            F.sum("label_count").alias("label_count"),
        )
        .withColumn("match_rate", percentage("label_count", "key_count"))
        .withColumn("warned", col("match_rate") < LOW_MATCH_RATE)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_CONF_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF_KEY)
