"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Results that are read more than once, and the state of iterative jobs, go to shared storage
rather than to executor memory or disks, so that losing an executor loses none of them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from legible.session import require_classic
from legible.sources.files import TemporaryFolder

_temporary_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    require_classic(spark)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="legible-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports
    column pruning.
    """
    return _stored(frame, _make_table_path(frame.sparkSession))


def materialize_with_counts(
    frame: DataFrame, **count_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and compute named counts, each given as a SQL aggregate.

    Iterative jobs use the counts as their stopping condition. They are computed from the
    written table, so task retries cannot inflate them.
    """
    materialized_df = materialize(frame)
    counts_df = materialized_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in count_exprs.items())
    )
    return materialized_df, counts_df.first().asDict()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this context."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.discard()


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    path = _make_table_path(spark)
    with temporary_tables(spark):
        return _stored(job(), path)


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` in ``materialize_and_clean_up``. Its first argument must be a DataFrame."""

    @wraps(job)
    def wrapper(frame: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return materialize_and_clean_up(
            frame.sparkSession, lambda: job(frame, *args, **kwargs)
        )

    return wrapper


def _make_table_path(spark: SparkSession) -> str:
    return f"{_temporary_folder.get() or get_checkpoint_folder(spark)}/table-{uuid.uuid4().hex}"


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
