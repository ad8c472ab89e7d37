"""Health checks for experiment assignment and exposure logging, to run before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    sort_array,
    struct,
    to_date,
    when,
)

from footfall.functions.stats import snap_to_zero
from footfall.operators.events import filter_attributable_events
from footfall.operators.exposure import (
    FROM_EVENTS,
    FROM_TAGS,
    MODES,
    get_all_exposures,
    get_variant_assignments,
    get_tag_exposures,
)
from footfall.operators.registry import IN_REGISTERED_WINDOW
from footfall.plans.bounded import broadcast_if_small


def check_sample_ratio(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Compare each planned arm's observed ``devices`` with the count ``expected`` from its weight.

    ``chi_square`` is the experiment's Pearson statistic; a large value indicates a sample ratio
    mismatch (SRM). Only exposures to planned arms, in the experiment's own mode and window, count.
    """
    arm_keys = ["experiment_id", "variant"]
    arms = (
        specs.filter(col("exposure_mode").isin(*MODES))
        .select(
            "experiment_id", "exposure_mode", "start_date", "end_date", inline("arms")
        )
        .filter("variant IS NOT NULL AND weight > 0")
    )
    valid_exposures = (
        get_all_exposures(filter_attributable_events(events))
        .join(broadcast_if_small(arms), [*arm_keys, "exposure_mode"])
        .filter(IN_REGISTERED_WINDOW)
    )
    arm_sizes = (
        get_variant_assignments(valid_exposures)
        .unionByName(arms.select(*arm_keys, "weight"), allowMissingColumns=True)
        .groupBy(*arm_keys)
        .agg(count("device_id").alias("devices"), F.sum("weight").alias("weight"))
    )
    experiment_window = Window.partitionBy("experiment_id")
    expected_share = col("weight") / F.sum("weight").over(experiment_window)
    chi_square_term = expr("try_divide(pow(devices - expected, 2), expected)")
    return arm_sizes.select(
        *arm_keys,
        "devices",
        (F.sum("devices").over(experiment_window) * expected_share).alias("expected"),
    ).withColumn(
        "chi_square", snap_to_zero(F.sum(chi_square_term).over(experiment_window))
    )


def audit_exposures(events: DataFrame) -> DataFrame:
    """Reconcile device exposures from participation events and tags for each experiment.

    Devices are split into ``event_only``, ``tag_only`` and ``both_sources``. ``tagged_earlier``
    counts devices tagged on a date before their first participation event, and ``multi_variant``
    counts devices exposed to more than one variant.
    """

    def first_exposure_date(mode: str):
        return to_date(F.min(when(col("exposure_mode") == mode, col("ts"))))

    # Group by variant first so the large aggregation uses fixed-width values and avoids a sort.
    device_exposures = (
        get_all_exposures(filter_attributable_events(events))
        .groupBy("device_id", "experiment_id", "variant")
        .agg(
            first_exposure_date(FROM_EVENTS).alias("by_event"),
            first_exposure_date(FROM_TAGS).alias("by_tag"),
        )
        .groupBy("device_id", "experiment_id")
        .agg(
            F.min("by_event").alias("by_event"),
            F.min("by_tag").alias("by_tag"),
            count("variant").alias("variants"),
        )
    )
    return device_exposures.groupBy("experiment_id").agg(
        expr("count_if(by_tag IS NULL) AS event_only"),
        expr("count_if(by_event IS NULL) AS tag_only"),
        expr("count_if(by_event IS NOT NULL AND by_tag IS NOT NULL) AS both_sources"),
        expr("count_if(by_tag < by_event) AS tagged_earlier"),
        expr("count_if(variants > 1) AS multi_variant"),
    )


def compute_variant_overlap(events: DataFrame) -> DataFrame:
    """Count ``devices`` tagged with two experiments on the same day, per pair of variants.

    ``expected`` is the count under independent assignment. To avoid an event-level self-join, each
    device is first reduced to its distinct daily tag sets, whose size depends on the number of
    running experiments rather than on traffic. Variant pairs are then counted within the device's
    partition.
    """
    tag = struct("experiment_id", "variant")
    tag_sets = (
        get_tag_exposures(filter_attributable_events(events))
        .filter("variant IS NOT NULL")
        .groupBy("device_id", to_date("ts"))
        .agg(sort_array(collect_set(tag)).alias("tags"))
        .groupBy("device_id")
        .agg(collect_set("tags").alias("sets"))
        .select("device_id", explode("sets").alias("tags"))
    )
    pair_keys = ["experiment_a", "variant_a", "experiment_b", "variant_b"]
    pair_counts = (
        tag_sets.selectExpr(
            "device_id", "tags", "inline(tags) AS (experiment_a, variant_a)"
        )
        .selectExpr(
            "device_id", *pair_keys[:2], "inline(tags) AS (experiment_b, variant_b)"
        )
        .filter("experiment_a < experiment_b")
        .groupBy(*pair_keys)
        .agg(count_distinct("device_id").alias("devices"))
    )

    def marginal_total(*variant_cols: str):
        return F.sum("devices").over(
            Window.partitionBy("experiment_a", "experiment_b", *variant_cols)
        )

    return pair_counts.withColumn(
        "expected",
        marginal_total("variant_a") / marginal_total() * marginal_total("variant_b"),
    )
