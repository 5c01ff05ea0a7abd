"""Maintain display tables from streaming sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from legible.conventions import ID, VERSION
from legible.frames import Tables
from legible.functions.text import column
from legible.jobs.deliveries import merge_delivery
from legible.jobs.live_display import LiveDisplay
from legible.operators.display import display_table
from legible.operators.routes import Route, Targets
from legible.sources.keyed_table import KeyedTable
from legible.streaming.arrivals import for_each_batch

_BATCH_COLUMN = "stream_batch"


def append_display(
    stream_df: DataFrame,
    routes: Sequence[Route],
    targets: Tables,
    folder: str,
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Resolve incoming rows against static targets and append them to the table in ``folder``.

    Each micro-batch overwrites its own partition, so replaying a batch is idempotent.
    """
    targets = Targets(targets)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        display_df = display_table(batch_df, routes, targets)
        display_df.write.mode("overwrite").parquet(
            f"{folder}/{_BATCH_COLUMN}={batch_id}"
        )

    return for_each_batch(stream_df, write_batch, checkpoint_folder, trigger_interval)


def read_appended_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that ``append_display`` has written so far."""
    return spark.read.parquet(folder).drop(_BATCH_COLUMN)


def upsert_display(
    stream_df: DataFrame,
    display: LiveDisplay,
    targets: Tables,
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each incoming record into ``display``.

    The table itself holds the state, so there is no watermark and late data is never dropped.
    """
    return for_each_batch(
        stream_df,
        lambda batch_df, _: display.merge(batch_df, targets),
        checkpoint_folder,
        trigger_interval,
    )


class LateTargetResolver:
    """Resolves one stream's references against another, handling late-arriving targets.

    A stream-stream join would need a time bound, could not retract a label, and would send all
    rows for a hot key to one task. Instead, both sides are stored as tables under ``folder``:
    unmatched rows are retained indefinitely, and a newer version of either side updates them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, field: str, label_column: str
    ) -> None:
        self._field = field
        self._label_column = label_column
        self._targets = KeyedTable(spark, f"{folder}/targets", [ID])
        rows_table = KeyedTable(spark, f"{folder}/rows", [ID])
        self._display = LiveDisplay(
            "rows", rows_table, [Route.direct(field, "targets", "found")]
        )

    def start(
        self,
        rows: DataFrame,
        targets: DataFrame,
        checkpoint_folder: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a single query over both streams, so their batches never run concurrently."""
        # Wrap the label in a struct to distinguish a null label from a target that has not arrived.
        label_struct = struct(column(self._label_column).alias("label")).alias("found")
        combined_df = rows.select(
            struct(ID, VERSION, column(self._field)).alias("row")
        ).unionByName(
            targets.select(struct(ID, VERSION, label_struct).alias("target")),
            allowMissingColumns=True,
        )
        return for_each_batch(
            combined_df, self._merge, checkpoint_folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return ``sys_id, sys_mod_count, ref_key, status, label`` for each ingested record.

        The status is 'no_key', 'waiting' or 'resolved'.
        """
        key = column(f"{self._field}_key")
        label_struct = column(self._field)
        status = when(key.isNull(), "no_key").when(label_struct.isNull(), "waiting")
        return self._display.table.read().select(
            ID,
            VERSION,
            key.alias("ref_key"),
            status.otherwise("resolved").alias("status"),
            label_struct["label"].alias("label"),
        )

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Check rows against every target in the batch, not only those new to the table, so that
        # replaying the batch recovers from a failure between the two commits.
        targets_df = batch_df.where("target IS NOT NULL").select("target.*")
        merge_delivery(self._targets, targets_df)
        rows_df = batch_df.where("row IS NOT NULL").select("row.*")
        self._display.merge(
            rows_df, {"targets": self._targets}, {"targets": targets_df}
        )
