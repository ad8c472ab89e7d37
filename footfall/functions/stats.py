"""Statistical column expressions. Division by zero returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    log,
    shiftrightunsigned,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

_FLOAT_EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    return when(F.abs(value) <= _FLOAT_EPSILON, 0.0).otherwise(value)


def one_sample_z(
    observed_rate: Column, expected_rate: Column, trials: Column
) -> Column:
    """Compute the one-proportion z-score of an observed rate against the expected rate."""
    return try_divide(
        observed_rate - expected_rate,
        sqrt(try_divide(expected_rate * (1 - expected_rate), trials)),
    )


def two_sample_z(
    successes: Column, trials: Column, base_successes: Column, base_trials: Column
) -> Column:
    """Compute the pooled two-proportion z-score of a group against a baseline."""
    pooled_rate = try_divide(successes + base_successes, trials + base_trials)
    variance_factor = try_divide(lit(1), trials) + try_divide(lit(1), base_trials)
    rate_diff = try_divide(successes, trials) - try_divide(base_successes, base_trials)
    return try_divide(
        rate_diff, sqrt(pooled_rate * (1 - pooled_rate) * variance_factor)
    )


def likelihood_z(successes: Column, trials: Column, expected_rate: Column) -> Column:
    """Compute the signed root of the binomial deviance, a z-score suitable for small samples."""

    def deviance_term(count: Column, probability: Column) -> Column:
        return when(
            count > 0, count * log(try_divide(count, trials * probability))
        ).otherwise(0.0)

    deviance = 2 * (
        deviance_term(successes, expected_rate)
        + deviance_term(trials - successes, 1 - expected_rate)
    )
    return signum(successes - trials * expected_rate) * sqrt(F.abs(deviance))


def hash_fraction(key_col: str, salt: str) -> Column:
    """Hash the key and salt to a deterministic value uniformly distributed in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), key_col), 11) / float(2**53)
