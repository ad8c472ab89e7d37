"""Detection of hot keys that have too many rows to aggregate in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.plans.bounded import RowLimitExceededError, collect_bounded
from footfall.plans.joins import get_shuffle_partitions

# Keeps a bucket without hot keys down to a small fraction of a shuffle partition's rows.
_BUCKETS_PER_PARTITION = 256


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], threshold: int, max_listed: int = 10_000
) -> Column:
    """Build a filter matching every key with over ``threshold`` rows, with few false positives.

    Rows are counted eagerly by key hash bucket to keep the shuffle small. The filter lists the
    buckets above the threshold. If there are more than ``max_listed``, it matches all rows.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*keys), num_buckets)
    hot_buckets = (
        df.groupBy(bucket.alias("bucket")).count().filter(col("count") > threshold)
    )
    try:
        hot_bucket_ids = [
            row.bucket for row in collect_bounded(hot_buckets, max_listed)
        ]
    except RowLimitExceededError:
        return lit(True)
    return bucket.isin(hot_bucket_ids) if hot_bucket_ids else lit(False)
