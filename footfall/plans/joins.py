"""Joins for skewed data, where one key accounts for a large share of the rows.

Both joins mirror ``DataFrame.join``: they take skewed ``rows``, a ``lookup`` with few rows per key,
the join keys, and an inner, left or semi join type. Where possible, pre-aggregate to a few rows per
key and use a plain join. Neither relies on adaptive query execution, and neither adds a broadcast
hint, because lookups grow with the data; Spark still broadcasts small lookups automatically.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]

_ROUTE = "_route"

# The hot key threshold and the target salt bucket size, as fractions of an average partition.
_HOT_KEY_PARTITION_FRACTION = 1 / 2
_SALT_BUCKET_PARTITION_FRACTION = 1 / 16


def plain_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join without salting, for input already aggregated to a few rows per key."""
    return rows.join(lookup, keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join with salting, spreading each hot key across partitions according to its row count.

    Lookup rows are replicated only for hot keys. The salt is derived from the input partition ID
    and the ``spread_by`` columns, so it is deterministic across task retries.

    Key counts are computed eagerly by scanning the key columns. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as ``traffic``.
    """
    return prepare_salted_join(rows, keys, spread_by=spread_by, traffic=traffic)(
        lookup, how
    )


def prepare_salted_join(
    rows: DataFrame,
    keys: list[str],
    *,
    spread_by: Sequence[str] = (),
    traffic: DataFrame | None = None,
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable :func:`salted_join` for ``rows`` that takes a lookup and a join type."""
    # Equal values of different types hash differently, so cast all keys to their types in `rows`.
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_buckets = _num_salt_buckets(rows if traffic is None else traffic, key_hash)
    salt = pmod(
        F.hash(lit(0), *spread_by).cast("long") + spark_partition_id(), num_buckets
    )
    salted = rows.withColumn(_ROUTE, key_hash.bitwiseXOR(salt))

    def join(lookup: DataFrame, how: str) -> DataFrame:
        replicated = lookup.withColumn(
            _ROUTE, explode(sequence(lit(0), num_buckets - 1))
        )
        replicated = replicated.withColumn(_ROUTE, key_hash.bitwiseXOR(col(_ROUTE)))
        return salted.join(replicated, [_ROUTE, *keys], how).drop(_ROUTE)

    return join


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _num_salt_buckets(traffic: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt bucket count. Hot keys number at most twice the partition count."""
    key_counts = traffic.groupBy(key_hash.alias(_ROUTE)).count()
    avg_partition_rows = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(traffic.sparkSession)
    relative_sizes = key_counts.select(
        _ROUTE, (col("count") / avg_partition_rows).alias("size")
    )
    hashes_by_bucket_count = defaultdict(list)
    for hot_key_hash, size in relative_sizes.filter(
        col("size") > _HOT_KEY_PARTITION_FRACTION
    ).collect():
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(size / _SALT_BUCKET_PARTITION_FRACTION))
        ].append(hot_key_hash)
    num_buckets = lit(1)
    for bucket_count, hashes in hashes_by_bucket_count.items():
        num_buckets = when(key_hash.isin(hashes), bucket_count).otherwise(num_buckets)
    return num_buckets
