"""Read incoming files as a stream and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from legible.sources.scratch import temporary_tables


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream.

    Spark streams only from directories and glob patterns. A path ending in ``.parquet`` may be
    a single file, so it is converted to a glob that matches only that path.
    """
    if path.endswith(".parquet"):
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its batch ID.

    Args:
        trigger_interval: A processing-time interval such as '1 minute'. If omitted, the query
            processes all available data and then stops, which suits scheduled runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_folder).start()
