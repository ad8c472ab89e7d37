"""Size checks and helpers for moving small tables between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class RowLimitExceededError(RuntimeError):
    """Raised when a DataFrame has more rows than the allowed limit."""


def collect_bounded(df: DataFrame, limit: int) -> list[Row]:
    """Collect all rows, raising :class:`RowLimitExceededError` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RowLimitExceededError(f"expected at most {limit} rows of {df.columns}")
    return rows


def is_small(df: DataFrame, limit: int = 100_000) -> bool:
    """Return whether ``df`` has at most ``limit`` rows, making a narrow table safe to broadcast."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`is_small`; otherwise return it unchanged."""
    return df.hint("broadcast") if is_small(df) else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so it has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
