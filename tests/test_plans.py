"""Test the query plans and skew handling that keep jobs fast and balanced on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from footfall import Experiment, experiment_flags, funnel_flags
from footfall.plans.bounded import RowLimitExceededError, collect_bounded
from footfall.plans.joins import salted_join
from footfall.plans.lineage import new_checkpoint_path
from footfall.plans.skew import build_hot_key_filter
from footfall.reports import get_standard_reports
from tests.compare import get_executed_plan

REPORTS = get_standard_reports()
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}
NO_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(
    ("name", "log_scans", "shuffles"),
    [
        ("event_filter", 1, 0),
        ("funnel_counts", 1, 5),
        ("funnel_breakdown", 1, 4),
        ("funnel_dropoff_next_event", 2, 7),
        ("funnel_top_paths", 1, 3),
        ("funnel_across_sessions", 1, 5),
        ("funnel_step_timing", 1, 10),
        ("experiment_rates", 2, 7),
        ("experiment_exposure_audit", 1, 3),
        ("retention_rows", 1, 1),
        ("retention_weekly_counts", 1, 2),
        ("active_devices_rolling", 1, 3),
        ("approx_weekly_return", 1, 3),
    ],
)
def test_report_scan_and_shuffle_counts(
    spark, sample_dir, with_settings, name, log_scans, shuffles
):
    with with_settings(LARGE_DATA_CONF):
        plan = get_executed_plan(REPORTS[name](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet.*event_log", plan)) == log_scans
    assert plan.count("- Exchange ") <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, with_settings
):
    with with_settings(LARGE_DATA_CONF):
        plan = get_executed_plan(REPORTS["funnel_counts"](spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"event_log.*PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in ("In(event_name", "GreaterThanOrEqual(ts", "LessThan(ts")
    )
    assert (
        read_schema
        == "struct<event_name:string,device_id:string,session_id:string,ts:timestamp_ntz>"
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two thirds of its rows on one hot key and a lookup grouped by key."""
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, id, 0) AS key"
    )
    return skewed_df, spark.range(0, 90_000, 2).groupBy(expr("int(id) AS key")).count()


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("experiment", [None, Experiment("exp")])
def test_flag_partitions_stay_balanced_with_skewed_device_id(
    spark, with_settings, experiment
):
    events_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "explode(array('experiment_participate', 'view')) AS event_name",
        "IF(id % 3 = 0, 'shared', string(id)) AS device_id",
        "md5(string(id)) AS session_id",
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS ts",
        "'exp' AS experiment_id",
        "'A' AS variant",
    )
    options = {"installs": events_df.select("device_id", "ts"), "attributes": []}
    with with_settings(LARGE_DATA_CONF | NO_SKEW_JOIN_CONF):
        if experiment:
            flags_df = experiment_flags(
                events_df, experiment, ["view", "buy"], **options
            )
        else:
            flags_df = funnel_flags(events_df, ["view", "buy"], **options)
        assert get_max_partition_fraction(flags_df.filter("new_old = 'new'")) < 2 / 16


@pytest.mark.parametrize(
    ("how", "by", "limit"), [("inner", [], 0.25), ("left", ["id"], 0.125)]
)
def test_salted_join_reduces_skew_and_matches_plain_join(
    skewed, with_settings, how, by, limit
):
    skewed_df, lookup_df = skewed
    with with_settings(LARGE_DATA_CONF | NO_SKEW_JOIN_CONF):
        salted_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by=by)
        assert sorted(salted_df.collect()) == sorted(
            skewed_df.join(lookup_df, "key", how).collect()
        )
        assert get_max_partition_fraction(salted_df) < limit


def test_hot_key_filter_has_no_false_negatives(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    hot_keys = {
        row.key for row in df.filter(build_hot_key_filter(df, ["key"], 999)).collect()
    }
    assert {None, -1} <= hot_keys and len(hot_keys) < 20
    assert df.filter(build_hot_key_filter(df, ["key"], 3000)).isEmpty()
    assert (
        df.filter(build_hot_key_filter(df, ["key"], 999, max_listed=1)).count() == 3000
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(4), 3)


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_checkpoints_require_shared_directory():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_checkpoint_path(session, "edges").startswith(
        "hdfs:///shared/footfall/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(mock_cluster_session({}), "edges")
