"""Add columns to a file-backed DataFrame without shuffling its rows.

A file scan returns the same rows in the same order regardless of the columns selected. A job can
therefore process a few columns, repartition the results to match the source, and zip them with the
full rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    monotonically_increasing_id,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from legible.frames import union_all
from legible.functions.text import column

POSITION = "__position"

_PARTITION = "__partition"
# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Scan:
    """Identically partitioned scans of one file-backed ``frame``.

    Attributes:
        parts: Projections of ``frame``, each with a ``POSITION`` column identifying its rows.
    """

    frame: DataFrame
    parts: Sequence[DataFrame]
    _positions: DataFrame
    _rows: JavaObject

    @classmethod
    def of(
        cls, frame: DataFrame, column_groups: Iterable[Sequence[str]]
    ) -> "Scan | None":
        """Pin the partitioning of ``frame`` and its projections, or return None if not possible."""
        if not (_is_plain_file_scan(frame) and can_zip(frame) and _has_rows(frame)):
            return None
        sc = frame.sparkSession.sparkContext
        projections = [
            frame.select(*map(column, names)) for names in ((), *column_groups)
        ]
        # File splits depend on the core count, which changes as executors are added or removed.
        parallelism = sc.defaultParallelism
        rows, *projection_rdds = map(_to_java_rdd, (frame, *projections))
        if sc.defaultParallelism != parallelism:
            return None
        positions, *indexed_projections = map(
            _add_positions, projections, projection_rdds
        )
        return cls(frame, indexed_projections, positions, rows)

    def with_values(self, values: DataFrame) -> DataFrame:
        """Return ``frame`` with the value columns of ``values`` appended, aligned by ``POSITION``.

        ``values`` may have several rows per position, but at most one non-null value per column
        for that position. If there is none, the column is null.
        """
        value_df = values.drop(POSITION)
        aligned = (
            union_all([values, self._positions], fill=True)
            .withColumn(_PARTITION, shiftright(POSITION, _ROW_BITS).cast("int"))
            .repartitionById(self._rows.getNumPartitions(), col(_PARTITION))
            .groupBy(_PARTITION, POSITION)
            .agg(
                *(
                    first(column(name), ignorenulls=True).alias(name)
                    for name in value_df.columns
                )
            )
            .sortWithinPartitions(_PARTITION, POSITION)
            .drop(_PARTITION, POSITION)
        )
        return _zip_rows(self.frame, self._rows, aligned)


def can_zip(frame: DataFrame) -> bool:
    """Return whether every column type round-trips through a ``Scan`` unchanged."""
    return all(
        _get_encoded_type(f.dataType) or f.dataType == TimestampType()
        for f in frame.schema
    )


def _is_plain_file_scan(frame: DataFrame) -> bool:
    """Return whether ``frame`` is a deterministic file scan with no filtering or reordering."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    if not plan.deterministic():
        return False
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(frame.inputFiles())


def _has_rows(frame: DataFrame) -> bool:
    """Return whether ``frame`` is non-empty.

    Stops at the first row, whereas ``isEmpty`` launches a task for every partition.
    """
    return bool(frame.select().take(1))


def _to_java_rdd(frame: DataFrame) -> JavaObject:
    """Convert to a Java RDD of encoded rows, avoiding the Python serialization of ``frame.rdd``."""
    return _encode_columns(frame)._jdf.javaRDD()


def _add_positions(frame: DataFrame, rows: JavaObject) -> DataFrame:
    spark = frame.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        rows, _encode_columns(frame)._jdf.schema()
    )
    position = monotonically_increasing_id().alias(POSITION)
    return DataFrame(pinned_jdf, spark).select(position, *_decode_columns(frame))


def _zip_rows(frame: DataFrame, rows: JavaObject, values: DataFrame) -> DataFrame:
    """Zip the ``rows`` of ``frame`` with the rows of ``values`` by position."""
    spark = frame.sparkSession
    # Up to maxFields fields, Spark generates a single method to convert each pair, which is too
    # large for the JVM to compile when rows are wide. Padding past that limit with a null struct
    # makes codegen split it into many short methods.
    padding_fields = (
        f"f{i}: int" for i in range(int(spark.conf.get("spark.sql.codegen.maxFields")))
    )
    padded = values.selectExpr(
        f"CAST(NULL AS struct<{', '.join(padding_fields)}>) AS padding", "*"
    )
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(
        *(encoders.row(_encode_columns(df)._jdf.schema()) for df in (frame, padded))
    )
    pairs = spark._jsparkSession.createDataset(
        rows.zip(_to_java_rdd(padded)).rdd(), encoder
    )
    padding, *value_columns = _decode_columns(padded, "_2.")
    return (
        DataFrame(pairs, spark)
        .where(padding.isNull())
        .select(*_decode_columns(frame, "_1."), *value_columns)
    )


def _get_encoded_type(data_type: DataType) -> DataType | None:
    """Return the type to cast values to for zipping, or None if there is none.

    Converting to the native Java types would alter malformed strings and historical dates.
    """
    if isinstance(data_type, StringType):
        return BinaryType()
    if isinstance(data_type, DateType):
        return TimestampNTZType()
    if isinstance(data_type, ArrayType):
        element_type = _get_encoded_type(data_type.elementType)
        return element_type and ArrayType(element_type, data_type.containsNull)
    if isinstance(data_type, StructType):
        fields = [
            (f.name, _get_encoded_type(f.dataType), f.nullable) for f in data_type
        ]
        all_encodable = all(encoded_type for _, encoded_type, _ in fields)
        return (
            StructType([StructField(*field) for field in fields])
            if all_encodable
            else None
        )
    passthrough_types = NumericType | BooleanType | BinaryType | TimestampNTZType
    return data_type if isinstance(data_type, passthrough_types) else None


def _encode_columns(frame: DataFrame) -> DataFrame:
    def encode(field: StructField) -> Column:
        if field.dataType == TimestampType():
            return unix_micros(column(field.name))
        return column(field.name).cast(_get_encoded_type(field.dataType))

    return frame.select(
        *(encode(field).alias(f"c{i}") for i, field in enumerate(frame.schema))
    )


def _decode_columns(frame: DataFrame, prefix: str = "") -> list[Column]:
    def decode(value: Column, field: StructField) -> Column:
        if field.dataType == TimestampType():
            value = timestamp_micros(value)
        return value.cast(field.dataType).alias(field.name, metadata=field.metadata)

    return [decode(col(f"{prefix}c{i}"), field) for i, field in enumerate(frame.schema)]
