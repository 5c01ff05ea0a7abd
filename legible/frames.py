"""Small helpers for building, combining and sizing DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructType

from legible.session import require_classic

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name: a plain dict or the result of ``TableSource.tables``."""

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small list, such as table names.

    Converting through Arrow embeds the rows in the plan, so reading them starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal from a small dict. Unlike a join, a map lookup triggers no Spark job."""
    return from_json(lit(json.dumps(entries)), f"map<string, {value_type}>")


def collect_as_literal_df(frame: DataFrame) -> DataFrame:
    """Collect a DataFrame and embed its rows in the plan. The caller must ensure it is small."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, as a balanced tree to keep plan analysis cheap.

    Args:
        fill: Allow missing columns and fill them with nulls.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to union")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid], fill).unionByName(union_all(dfs[mid:], fill), fill)


def classify_data_type(data_type: DataType) -> str:
    """Classify a data type as 'struct' (a reference), 'string' or 'other'."""
    if isinstance(data_type, StructType):
        return "struct"
    return "string" if isinstance(data_type, StringType) else "other"


def column_kinds(frame: DataFrame) -> dict[str, str]:
    """Map each top-level column's exact name to its type category."""
    return {field.name: classify_data_type(field.dataType) for field in frame.schema}


def struct_columns(frame: DataFrame) -> list[str]:
    """Return the names of top-level struct columns, all of which are treated as references."""
    return [name for name, kind in column_kinds(frame).items() if kind == "struct"]


def row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``(table_name, column_count, row_count)`` for each table."""
    count_dfs = [
        df.select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    ]
    schema = "table_name string, column_count int, row_count bigint"
    return union_all(count_dfs or [create_literal_df(spark, [], schema)])


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate comes from file sizes and costs no job. A frame of unknown size never fits.
    """
    require_classic(frame.sparkSession)
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so jobs on small tables share the cluster.

    On failure, pending calls are cancelled and the error is raised once running calls finish.
    """
    items = list(dict.fromkeys(items))
    if len(items) < 2:
        return {item: func(item) for item in items}
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        for future in as_completed(futures.values()):
            future.result()
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results."""
    return list(map_parallel(spark, lambda step: step(), steps).values())


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache results by arguments. Concurrent calls with the same arguments wait for the first."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: object) -> Result:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper


def open_tables(
    spark: SparkSession, tables: Tables, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open the named tables, skipping missing ones and reading schemas concurrently."""
    return map_parallel(
        spark, lambda name: tables[name], (n for n in names if n in tables)
    )
