"""Cohort analysis: retention rates by segment, survival, forecasts and revenue.

Rates count only *eligible* devices, those for which the whole measured period lies inside the
window. Recently acquired devices would otherwise bias every curve downward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    product,
    sort_array,
    struct,
    to_date,
    trunc,
)

from footfall.functions.arrays import ascending_sequence
from footfall.functions.dates import (
    DateLike,
    as_date,
    date_literal,
    days_before,
    full_weeks_between,
)
from footfall.functions.stats import snap_to_zero
from footfall.operators.events import (
    StepLike,
    filter_attributable_events,
    in_window,
    select_events,
)
from footfall.operators.experiment_stats import with_days_since_exposure
from footfall.operators.exposure import get_variant_assignments, get_event_exposures
from footfall.operators.funnels import build_funnel_units
from footfall.operators.installs import get_first_installs, with_latest_install
from footfall.operators.retention import (
    LOOKBACK_DAYS,
    build_cohort_histories,
    collect_device_dates,
    filter_first_seen_since,
)

_PERIOD_DAYS = {"day": 1, "week": 7}


def compute_retention_rates(
    devices: DataFrame,
    by: Sequence[str],
    end: DateLike,
    offsets: Sequence[int],
    period: str = "day",
) -> DataFrame:
    """Compute ``eligible``, ``retained`` and ``rate`` per group and ``<period>_offset``.

    ``devices`` has one row per device with its ``action_date`` and its active ``days`` as offsets
    from that date. Each device adds one row per return, however many offsets are requested.
    """
    period_days = _PERIOD_DAYS[period]
    offset_column = f"{period}_offset"
    offsets_sql = f"array({', '.join(str(int(n)) for n in sorted(set(offsets)))})"
    observed_days = datediff(date_literal(end), "action_date") + 1
    return_offsets_sql = f"array_intersect(transform(days, day -> int(floor(day / {period_days}))), {offsets_sql})"
    # Append a null sentinel per device, which counts it in the denominator of every offset.
    return_counts = (
        devices.select(
            *by,
            floor(observed_days / period_days).alias("periods_seen"),
            expr(f"explode(concat({return_offsets_sql}, array(NULL))) AS returned"),
        )
        .groupBy(*by, "periods_seen", "returned")
        .count()
    )
    applicable_offsets = expr(f"IF(returned IS NULL, {offsets_sql}, array(returned))")
    return (
        return_counts.withColumn(offset_column, explode(applicable_offsets))
        .filter(col(offset_column) < col("periods_seen"))
        .groupBy(*by, offset_column)
        .agg(
            expr("sum(IF(returned IS NULL, count, 0)) AS eligible"),
            expr("sum(IF(returned IS NULL, 0, count)) AS retained"),
        )
        .withColumn("rate", col("retained") / col("eligible"))
    )


def compute_retention_by_channel(
    events: DataFrame,
    installs: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    days: Sequence[int] = (1, 7, 30),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute day-N retention by the latest install's ``channel`` as of the device's first day."""
    cohort = build_cohort_histories(events, action, start, end, lookback_days)
    with_cutoff = cohort.withColumn("next_day", date_add("action_date", 1))
    with_channel = with_latest_install(with_cutoff, installs, before="next_day").fillna(
        "unknown", "channel"
    )
    return compute_retention_rates(with_channel, ["channel"], end, days)


def compute_retention_by_feature(
    events: DataFrame,
    start: DateLike,
    end: DateLike,
    weeks: Sequence[int] = range(13),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute weekly retention for every ``event_name``, with a separate cohort for each."""
    history = in_window(events, days_before(start, lookback_days), end)
    devices = collect_device_dates(
        history.filter("event_name IS NOT NULL"), "event_name"
    )
    return compute_retention_rates(
        filter_first_seen_since(devices, start), ["event_name"], end, weeks, "week"
    )


def compute_retention_by_funnel_depth(
    events: DataFrame,
    steps: Sequence[StepLike],
    start: DateLike,
    end: DateLike,
    weeks: Sequence[int] = range(1, 5),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute weekly retention on a funnel's first step, by ``depth`` reached on the first day."""
    history = filter_attributable_events(
        in_window(events, days_before(start, lookback_days), end)
    )
    dates = sort_array(collect_set("date")).alias("dates")
    first_day_max_depth = min_by("depth", struct("date", -col("depth"))).alias("depth")
    devices = (
        build_funnel_units(history, steps)
        .groupBy("device_id")
        .agg(dates, first_day_max_depth)
    )
    return compute_retention_rates(
        filter_first_seen_since(devices, start), ["depth"], end, weeks, "week"
    )


def compute_retention_by_variant(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    days: Sequence[int] = range(1, 29),
) -> DataFrame:
    """Compute day-N retention after exposure for every experiment and variant in the window."""
    events = in_window(events, start, end)
    exposed_devices = with_days_since_exposure(
        get_variant_assignments(get_event_exposures(events)),
        select_events(events, action),
    ).withColumnRenamed("exp_date", "action_date")
    return compute_retention_rates(
        exposed_devices, ["experiment_id", "variant"], end, days
    )


def forecast_retention(
    events: DataFrame,
    action: StepLike,
    start: DateLike,
    end: DateLike,
    horizons: Sequence[int] = (30, 90, 180),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Fit the power law ``a * day ** b`` to each weekly cohort and extrapolate to ``horizons``.

    The fit is a log-log least squares regression over the ``points`` days with nonzero retention.
    Cohorts with fewer than two such days are excluded, and forecasts are capped at 1.
    """
    cohort = build_cohort_histories(
        events, action, start, end, lookback_days
    ).withColumn("cohort_week", full_weeks_between(date_literal(start), "action_date"))
    day_offsets = range(1, (as_date(end) - as_date(start)).days + 1)
    coefficients = (
        compute_retention_rates(cohort, ["cohort_week"], end, day_offsets)
        .filter("retained > 0")
        .groupBy("cohort_week")
        .agg(
            expr("int(count(*)) AS points"),
            expr("exp(regr_intercept(ln(rate), ln(day_offset))) AS a"),
            snap_to_zero(expr("regr_slope(ln(rate), ln(day_offset))")).alias("b"),
        )
        .filter("points >= 2")
    )
    return coefficients.selectExpr(
        "*", *(f"least(a * pow({day}, b), 1) AS day_{day}" for day in horizons)
    )


def compute_survival_curves(
    events: DataFrame, start: DateLike, end: DateLike, inactivity_days: int = 28
) -> DataFrame:
    """Compute Kaplan-Meier ``survival`` per monthly cohort and ``lifetime_days``.

    A lifetime runs from a device's first active date to its last. The device has churned if it
    sent no events in the last ``inactivity_days`` of the window; otherwise it is censored.
    """
    lifetimes = (
        filter_attributable_events(in_window(events, start, end))
        .groupBy("device_id")
        .agg(to_date(F.min("ts")).alias("first"), to_date(F.max("ts")).alias("last"))
    )
    is_churned = col("last") <= date_literal(days_before(end, inactivity_days))
    lifetime_counts = lifetimes.groupBy(
        trunc("first", "month").alias("cohort_month"),
        datediff("last", "first").alias("lifetime_days"),
    ).agg(
        count_if(is_churned).alias("churned"), count_if(~is_churned).alias("censored")
    )

    cohort_window = Window.partitionBy("cohort_month")
    at_risk = expr("sum(churned + censored)").over(
        cohort_window.orderBy(desc("lifetime_days"))
    )
    survival = product(expr("1 - churned / at_risk")).over(
        cohort_window.orderBy("lifetime_days")
    )
    return lifetime_counts.select(
        "cohort_month", "lifetime_days", at_risk.alias("at_risk"), "churned", "censored"
    ).withColumn("survival", survival)


def compute_cohort_revenue(
    events: DataFrame,
    installs: DataFrame,
    purchase: StepLike,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Compute revenue by week since install, grouping devices by the week of their first install.

    Cohort weeks are aligned to ``start``. Purchases are deduplicated and refunds are subtracted.
    Every week that has begun by ``end`` is included, with the running total per installed device.
    """
    first_day = date_literal(start)
    last_day = date_literal(end)
    devices = (
        get_first_installs(installs)
        .select("device_id", to_date("installed_at").alias("installed"))
        .filter(col("installed").between(first_day, last_day))
        .withColumn(
            "cohort_start",
            date_add(first_day, 7 * full_weeks_between(first_day, "installed")),
        )
    )
    purchases = (
        select_events(events, purchase, start, end)
        .select("event_id", "device_id", to_date("ts").alias("date"), "price_cents")
        .distinct()
        .groupBy("device_id", "date")
        .agg(F.sum("price_cents").alias("price_cents"))
    )
    revenue = (
        purchases.join(devices, "device_id")
        .filter("date >= installed")
        .withColumn("week_offset", full_weeks_between("installed", "date"))
        .select("cohort_start", "week_offset", "price_cents")
    )
    cohort_week_spine = (
        devices.groupBy("cohort_start")
        .agg(count("*").alias("devices"))
        .withColumn(
            "week_offset",
            explode(
                ascending_sequence(0, full_weeks_between("cohort_start", last_day))
            ),
        )
    )
    cumulative_window = Window.partitionBy("cohort_start").orderBy("week_offset")
    return (
        cohort_week_spine.unionByName(revenue, allowMissingColumns=True)
        .groupBy("cohort_start", "week_offset")
        .agg(
            F.max("devices").alias("devices"),
            F.sum(coalesce("price_cents", lit(0))).alias("revenue_cents"),
        )
        .withColumn("cumulative_cents", F.sum("revenue_cents").over(cumulative_window))
        .withColumn("cents_per_device", col("cumulative_cents") / col("devices"))
    )
