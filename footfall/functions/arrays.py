"""Array helpers that Spark does not provide natively."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    when,
    zip_with,
)


def ascending_sequence(
    start: Column | int, stop: Column | int, step: int = 1
) -> Column:
    """Return the integers from ``start`` to ``stop`` inclusive, or null if ``start > stop``."""
    start, stop = lit(start), lit(stop)
    return when(start <= stop, sequence(start, stop, lit(step)))


def collapse_runs(values: Column) -> Column:
    """Remove consecutive duplicates from an array that contains no nulls."""
    lagged_values = concat(array(lit(None)), values)
    run_starts = zip_with(
        values, lagged_values, lambda x, prev: when(~x.eqNullSafe(prev), x)
    )
    return array_compact(run_starts)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate_count = count + F.pow(lit(2), exponent).cast("int")
        return when(
            get(sorted_values, candidate_count - 1) <= value, candidate_count
        ).otherwise(count)

    exponents = sequence(floor(log2(size(sorted_values))), lit(0))
    return coalesce(aggregate(exponents, lit(0), advance), lit(0))
