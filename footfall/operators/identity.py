"""Identity resolution: group devices that share accounts so reports can count users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize


def build_identity_groups(
    events: DataFrame, placeholder_ids: Sequence[str] = ()
) -> DataFrame:
    """Assign each device to a group of devices transitively linked by shared accounts.

    ``group_id`` is the group's smallest device id. ``group_devices`` and ``group_accounts`` give
    its size, which also helps detect groups over-merged by a shared id. ``placeholder_ids`` are
    ids sent by many devices; their accounts are ignored, so each forms a singleton group.
    """
    account_id = when(~col("device_id").isin(*placeholder_ids), col("account_id"))
    logins = events.filter("device_id IS NOT NULL").select(
        "device_id", account_id.alias("account_id")
    )
    logins = materialize(logins.distinct(), "logins")
    account_logins = logins.filter("account_id IS NOT NULL")
    # Linking an account's devices to one anchor gives the same components as linking every pair.
    anchors = account_logins.groupBy("account_id").agg(
        F.min("device_id").alias("anchor")
    )
    edges = salted_join(account_logins, anchors, ["account_id"])
    components = find_connected_components(edges.select("device_id", "anchor"))

    devices = (
        logins.selectExpr("device_id", "0 AS accounts")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("device_id")
        .agg(F.sum("accounts").alias("accounts"))
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .withColumn("component", coalesce("component", "device_id"))
    )
    devices = materialize(devices, "devices")
    groups = devices.groupBy("component").agg(
        F.min("device_id").alias("group_id"),
        count("*").alias("group_devices"),
        F.sum("accounts").alias("group_accounts"),
    )
    return salted_join(devices, groups, ["component"]).drop("component", "accounts")


def replace_device_with_group_id(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each event's ``device_id`` with its ``group_id`` so that operators count users."""
    joined = salted_join(
        events, groups.select("device_id", "group_id"), ["device_id"], "left"
    )
    return joined.withColumn("device_id", coalesce("group_id", "device_id")).select(
        events.columns
    )


def find_connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has two columns of node ids. Each node is merged into the lowest-hash node among
    itself and its neighbours, recursively until no edges remain (randomised contraction,
    Bögeholz et al. 2020). Each level shrinks the graph by a constant factor, so even long chains
    take a logarithmic number of levels. High-degree nodes are only aggregated or looked up.
    """
    normalized_edges = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = materialize(normalized_edges.filter("a != b").distinct(), "edges")
    if edges.isEmpty():
        return edges.toDF("node", "component")

    endpoints = edges.select("a", "b", explode(array("a", "b")).alias("node"))
    hashed_endpoints = (
        struct(xxhash64(lit(level), name), col(name).alias("id")) for name in "ab"
    )
    leaders = endpoints.groupBy("node").agg(
        F.min(least(*hashed_endpoints))["id"].alias("leader")
    )
    leaders = materialize(leaders, "leaders")
    contracted_edges = (
        salted_join(endpoints, leaders, ["node"], spread_by=["a", "b"])
        .groupBy("a", "b")
        .agg(F.min("leader"), F.max("leader"))
        .drop("a", "b")
    )
    components = find_connected_components(contracted_edges, level + 1).toDF(
        "leader", "component"
    )
    return salted_join(
        leaders, components, ["leader"], "left", spread_by=["node"]
    ).select("node", coalesce("component", "leader").alias("component"))
