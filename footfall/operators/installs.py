"""Derive each device's install times and acquisition channel from the install log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date

from footfall.functions.dates import epoch_micros
from footfall.operators.events import filter_attributable_events
from footfall.plans.joins import Join, salted_join


def app_installs(installs: DataFrame, app: str) -> DataFrame:
    """Filter installs to one app, as expected by operators with an ``installs`` argument."""
    return installs.filter(col("app") == app)


def install_dates(installs: DataFrame) -> DataFrame:
    """Return the distinct ``device_id`` and ``install_date`` pairs, including reinstalls."""
    device_dates = filter_attributable_events(installs).select(
        "device_id", to_date("ts").alias("install_date")
    )
    return device_dates.distinct()


def tag_new_old(
    df: DataFrame, installs: DataFrame, join: Join = salted_join
) -> DataFrame:
    """Add ``new_old``: ``new`` if the ``device_id`` installed on the row's ``date``, else ``old``.

    Time of day is ignored, a reinstall counts as new, and the row count is preserved.
    The default ``join`` suits raw events; see :mod:`footfall.plans.joins` for alternatives.
    """
    new_devices = install_dates(installs).select(
        "device_id", col("install_date").alias("date"), lit("new").alias("new_old")
    )
    tagged = join(df, new_devices, ["device_id", "date"], "left")
    return tagged.withColumn("new_old", coalesce("new_old", lit("old")))


def get_first_installs(installs: DataFrame) -> DataFrame:
    """Return each device's earliest ``installed_at`` and its ``channel`` (smallest on a tie)."""
    first_install = F.min(struct(col("ts").alias("installed_at"), "channel")).alias(
        "first"
    )
    return (
        filter_attributable_events(installs)
        .groupBy("device_id")
        .agg(first_install)
        .select("device_id", "first.*")
    )


def with_latest_install(
    devices: DataFrame, installs: DataFrame, before: str
) -> DataFrame:
    """Add ``installed_at`` and ``channel`` of the latest install earlier than column ``before``.

    ``devices`` must have one row per device. Both columns are null if there is no such install.
    Ties are broken by the smallest channel.
    """
    install_history = filter_attributable_events(installs).select(
        "device_id", col("ts").alias("installed_at"), "channel"
    )
    prior_installs = salted_join(install_history, devices, ["device_id"]).filter(
        col("installed_at") < col(before)
    )
    latest_first_key = struct(-epoch_micros("installed_at"), "channel", "installed_at")
    latest = prior_installs.groupBy("device_id").agg(
        F.min(latest_first_key).alias("install")
    )
    return devices.join(
        latest.select("device_id", "install.installed_at", "install.channel"),
        "device_id",
        "left",
    )
