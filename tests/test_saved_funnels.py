import re

import pytest

from footfall.operators import saved_funnels
from footfall.operators.events import as_steps
from footfall.operators.registry import run_registered_experiments
from footfall.operators.saved_funnels import (
    FunnelSet,
    SavedFunnel,
    run_saved_funnels,
    compute_step_totals,
)
from footfall.reports.experiments import registered_experiments_report
from footfall.reports.funnels import saved_funnels_report
from footfall.sources.tables import EVENT_LOG, EXPERIMENT_SPECS, FUNNEL_SPECS
from tests.brute_force import complete, group_by, read_rows, match_funnel_chain, unit_of
from tests.builders import (
    day,
    event,
    create_dataframe,
    make_participation_event,
    tuples_to_dicts,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    read_report_sql,
)

INVALID_FUNNEL_NAMES = {
    "unfinished_filter",
    "retired_column",
    "unnamed_step",
    "blank_draft",
    "no_steps",
    "null_step",
    "bad_column",
}
VIEW_THEN_BUY = SavedFunnel("buying", as_steps(["view", "buy"]))


def get_matching_event_ids(connection, spec, step):
    cursor = connection.execute(
        f"""SELECT event_id FROM event_log
            WHERE event_name = ? AND device_id IS NOT NULL AND ({step["predicate"] or "true"})
              AND CAST(ts AS DATE) BETWEEN DATE '{spec["start_date"] or "0001-01-01"}'
                                       AND DATE '{spec["end_date"] or "9999-12-31"}'""",
        [step["event_name"]],
    )
    return [event_id for (event_id,) in cursor.fetchall()]


def test_saved_funnels_report_matches_brute_force(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected = []
    rows_by_unit = group_by(
        complete(read_rows(EVENT_LOG, data_dir), "device_id", "ts"), unit_of
    )
    for spec in read_rows(FUNNEL_SPECS, data_dir):
        if spec["funnel_name"] in INVALID_FUNNEL_NAMES:
            continue
        ids_by_step = [
            get_matching_event_ids(connection, spec, step) for step in spec["steps"]
        ]
        matchers = [
            lambda row, event_ids=frozenset(event_ids): row["event_id"] in event_ids
            for event_ids in ids_by_step
        ]
        depths = [
            len(match_funnel_chain(rows, matchers)) for rows in rows_by_unit.values()
        ]
        for n, step in enumerate(spec["steps"], start=1):
            step_total = (
                len(ids_by_step[0])
                if len(ids_by_step) == 1
                else sum(depth >= n for depth in depths)
            )
            expected.append((spec["funnel_name"], n, step["event_name"], step_total))
    assert_same_rows(saved_funnels_report(spark, data_dir), expected)


def test_unskewed_timelines_are_shuffled_once(spark, sample_dir):
    funnel = SavedFunnel("editing", as_steps(["editor_open", "edit_save"]))
    plan = get_executed_plan(
        FunnelSet([funnel]).timelines(EVENT_LOG.read(spark, sample_dir))
    )
    assert plan.count("- Exchange ") == plan.count("FileScan parquet") == 1


def test_hot_key_timeline_is_pruned_before_aggregation(spark):
    events_df = spark.range(100_000).selectExpr(
        "IF(id % 2 = 0, 'view', 'buy') AS event_name",
        "'shared' AS device_id",
        "IF(id < 5000, string(id DIV 2), 'stuck') AS session_id",
        "timestamp_micros(id * 100) AS ts",
    )
    assert (
        FunnelSet([VIEW_THEN_BUY])
        .timelines(events_df)
        .filter("size(marks) > 30")
        .isEmpty()
    )
    expected = [("buying", 1, "view", 2501), ("buying", 2, "buy", 2501)]
    assert_same_rows(compute_step_totals(events_df, [VIEW_THEN_BUY]), expected)


@pytest.mark.parametrize("limit", [0, 5])
def test_full_and_sliced_timelines_produce_same_report(
    spark, awkward_dir, monkeypatch, limit
):
    unsliced_report_df = saved_funnels_report(spark, awkward_dir)
    monkeypatch.setattr(saved_funnels, "WHOLE_TIMELINE_EVENTS", limit)
    assert_same_rows(saved_funnels_report(spark, awkward_dir), unsliced_report_df)


def test_duplicates_count_once_and_null_keys_do_not_convert(spark):
    keys = [("d", "s"), ("d", None), ("", ""), (None, "s")]
    rows = [
        event(name, device, "2024-01-01 10:00", session)
        for device, session in keys
        for name in ("view", "buy")
    ]
    events_df = create_dataframe(
        spark, EVENT_LOG, [*rows, *rows, event("view", "no clock", None)]
    )
    expected = [("buying", 1, "view", 3), ("buying", 2, "buy", 2)]
    assert_same_rows(compute_step_totals(events_df, [VIEW_THEN_BUY]), expected)


@pytest.mark.parametrize(
    "predicate",
    [
        "origin = ",
        "origin = 'home' AND",
        "true) OR (true",
        "no_such_column > 1",
        "origin",
        "count(*) > 1",
        "row_number() OVER (ORDER BY ts) = 1",
        "no_such_function(origin)",
        "CAST(origin AS INT) > 0",
        "1 / 0 > 1",
        "assert_true(origin = 'push') IS NULL",
        "origin RLIKE '('",
        "date_format(ts, 'YYYY') = '2024'",
        "map_from_entries(experiments)['exp_toolbar'] = 'control'",
    ],
)
def test_invalid_predicate_rejects_only_affected_funnel(spark, caplog, predicate):
    columns = {
        "origin": "home",
        "experiments": [{"name": "exp_toolbar", "variant": "control"}] * 2,
    }
    rows = [
        event(name, "d", "2024-01-01 10:00", **columns) for name in ("view", "click")
    ]
    specs = tuples_to_dicts(
        "funnel_specs",
        ("broken", [("view", predicate), ("click", None)], None, None),
        ("sound", [("view", "origin = 'home'"), ("click", "")], None, None),
    )
    result = run_saved_funnels(
        create_dataframe(spark, EVENT_LOG, rows),
        create_dataframe(spark, FUNNEL_SPECS, specs),
    )
    assert_same_rows(result.report, [("sound", 1, "view", 1), ("sound", 2, "click", 1)])
    assert list(result.rejected) == ["broken"] and result.rejected["broken"]
    assert "Rejected the saved funnel 'broken'" in caplog.text


def test_data_dependent_task_failure_rejects_only_affected_funnel(spark, awkward_dir):
    specs = tuples_to_dicts(
        "funnel_specs",
        ("broken", [("search", "app_version > 8"), ("purchase", None)], None, None),
        ("broken_single", [("search", "100 / price_cents > 1")], None, None),
        ("sound", [("search", None), ("purchase", None)], None, None),
    )
    events_df = EVENT_LOG.read(spark, awkward_dir)
    result = run_saved_funnels(events_df, create_dataframe(spark, FUNNEL_SPECS, specs))
    assert set(result.rejected) == {"broken", "broken_single"}
    assert {row.funnel_name for row in result.report.collect()} == {"sound"}


def test_invalid_predicates_on_stored_events_do_not_affect_other_funnels(
    spark, sample_dir
):
    predicates = {
        "year": "date_format(ts, 'YYYY') = '2024'",
        "tags": "map_from_entries(experiments)['exp_toolbar'] = 'control'",
    }
    invalid_specs = [
        (name, [("app_open", sql), ("search", None)], None, None)
        for name, sql in predicates.items()
    ]
    events_df = EVENT_LOG.read(spark, sample_dir)
    base_specs_df = FUNNEL_SPECS.read(spark, sample_dir)
    specs_df = base_specs_df.union(
        create_dataframe(
            spark, FUNNEL_SPECS, tuples_to_dicts("funnel_specs", *invalid_specs)
        )
    )
    result = run_saved_funnels(events_df, specs_df)
    assert (
        "YYYY" in result.rejected["year"] and "NULL_MAP_KEY" in result.rejected["tags"]
    )
    assert_same_rows(result.report, run_saved_funnels(events_df, base_specs_df).report)


def test_corrupt_file_fails_job_instead_of_rejecting_funnels(spark, tmp_path):
    # The file is corrupt on purpose.
    (tmp_path / "event_log.parquet").write_text("not Parquet")
    specs = tuples_to_dicts(
        "funnel_specs", ("sound", [("view", "origin = 'home'")], None, None)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_saved_funnels(
            EVENT_LOG.read(spark, str(tmp_path)),
            create_dataframe(spark, FUNNEL_SPECS, specs),
        )


def test_invalid_experiments_are_rejected_with_reason(spark, awkward_dir):
    events_df = EVENT_LOG.read(spark, awkward_dir)
    specs_df = EXPERIMENT_SPECS.read(spark, awkward_dir)
    rejected = run_registered_experiments(events_df, specs_df).rejected
    assert set(rejected) == {"exp_paywall", "exp_onboarding", "export"}
    assert "exposure mode" in rejected["exp_paywall"]


def test_experiments_shuffle_by_session_once(spark, sample_dir):
    plan = get_executed_plan(registered_experiments_report(spark, sample_dir))
    assert len(re.findall(r"- Exchange .*session_id", plan)) == 1


def test_timelines_include_only_events_within_matching_funnel_date_range(spark):
    one_day_funnel = SavedFunnel(
        "trial", as_steps(["search", "buy"]), day("2024-01-02"), day("2024-01-02")
    )
    times = ["2024-01-01 23:59:59", "2024-01-02", "2024-01-02 23:59:59", "2024-01-03"]
    rows = [event(name, name, ts, ts) for name in ("search", "buy") for ts in times]
    timelines_df = FunnelSet([VIEW_THEN_BUY, one_day_funnel]).timelines(
        create_dataframe(spark, EVENT_LOG, rows)
    )
    expected = [("buy", ts) for ts in times] + [("search", ts) for ts in times[1:3]]
    assert_same_rows(timelines_df.select("device_id", "session_id"), expected)


def test_experiments_deduplicate_events_and_keep_null_variants_and_sessions(spark):
    first_day = day("2024-01-01")
    second_day = day("2024-01-02")
    ts = "2024-01-02 10:00"
    specs = tuples_to_dicts(
        "experiment_specs",
        ("one_day", "E", second_day, second_day, ["view", "buy"], None),
        ("reversed", "E", second_day, first_day, ["view", "buy"], None),
    )
    keys = [("d", "s"), ("d", None), (None, "s"), ("unexposed", "s")]
    rows = [
        event(name, device, ts, session)
        for device, session in keys
        for name in ("view", "buy", None)
    ]
    rows += [
        make_participation_event(device, ts, spec["experiment_id"], None)
        for device in ("d", None)
        for spec in specs
    ]
    events_df = create_dataframe(spark, EVENT_LOG, rows * 2)
    report_df = run_registered_experiments(
        events_df, create_dataframe(spark, EXPERIMENT_SPECS, specs)
    ).report
    assert_same_rows(
        report_df, [("one_day", None, 1, 2, 1.0), ("one_day", None, 2, 1, 0.5)]
    )


def test_experiments_match_reference_sql_with_full_and_sliced_timelines(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(saved_funnels, "WHOLE_TIMELINE_EVENTS", 5)
    report_df = registered_experiments_report(spark, awkward_dir)
    assert_matches_sql(
        report_df, awkward_dir, read_report_sql(registered_experiments_report)
    )


def test_empty_spec_tables_produce_empty_reports(spark, awkward_dir):
    events_df = EVENT_LOG.read(spark, awkward_dir)
    assert run_saved_funnels(
        events_df, create_dataframe(spark, FUNNEL_SPECS, [])
    ).report.isEmpty()
    assert run_registered_experiments(
        events_df, create_dataframe(spark, EXPERIMENT_SPECS, [])
    ).report.isEmpty()
