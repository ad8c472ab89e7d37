"""Evaluate models on held-out rows and on synthetic data with known ground truth."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from footfall.models.anomalies import diagnose_drops
from footfall.models.completion import predict_funnel_completion
from footfall.models.logistic import Feature, fit_logistic
from footfall.models.segments import segment_devices_by_behaviour, fit_centroids
from footfall.models.uplift import (
    build_uplift_dataset,
    evaluate_uplift_by_band,
    predict_uplift,
)
from footfall.reports import models
from footfall.reports.settings import EDIT_FUNNEL, TOOLBAR_EXPERIMENT
from footfall.sources.tables import EVENT_LOG, INSTALLS
from tests.brute_force import (
    complete,
    group_by,
    sort_events,
    build_name_matchers,
    read_rows,
    match_funnel_chain,
    unit_of,
)
from tests.builders import (
    make_edge_case_tables,
    day,
    event,
    create_dataframe,
    install,
    make_participation_event,
    write_tables,
)
from tests.compare import assert_same_rows


def uniform_noise_sql(salt):
    """Return a SQL expression for a deterministic uniform value in [0, 1) per ``id``."""
    return f"(pmod(xxhash64(id, '{salt}'), 1000000) / 1000000)"


def mean_squared_error(scores, outcomes):
    return np.mean((np.asarray(scores) - np.asarray(outcomes)) ** 2)


def roc_auc(scores, outcomes):
    scores = np.asarray(scores)
    outcomes = np.asarray(outcomes)
    return (
        np.mean(np.sign(scores[outcomes == 1][:, None] - scores[outcomes == 0])) / 2
        + 0.5
    )


def test_logistic_regression_recovers_true_probabilities(spark):
    train_df = (
        spark.range(200_000)
        .selectExpr(
            "id",
            "id % 5 AS x",
            """array('a', "it's \\\\", NULL)[int(id % 3)] AS kind""",
        )
        .withColumn("truth", expr("1 / (1 + exp(1 - 0.5 * x - int(kind <=> 'a')))"))
        .withColumn("label", expr(f"int({uniform_noise_sql('label')} < truth)"))
    )
    model = fit_logistic(
        train_df, "label", [Feature("x"), Feature("kind", categorical=True)]
    )
    assert model.score(train_df).selectExpr("max(abs(score - truth))").first()[0] < 0.01


def test_logistic_regression_learns_every_category(spark):
    train_df = spark.range(30_000).selectExpr(
        "id % 150 AS kind",
        "IF(kind % 2 = 0, 0.9D, 0.1D) AS truth",
        "int(id < 30000 * truth) AS y",
    )
    model = fit_logistic(train_df, "y", [Feature("kind", categorical=True)])
    learned_df = (
        model.score(train_df)
        .filter("abs(score - truth) < 0.02")
        .select("kind")
        .distinct()
    )
    assert learned_df.count() == 150
    unseen_row = model.score(spark.range(150, 151).toDF("kind")).first()
    assert unseen_row.score == pytest.approx(0.5, abs=0.01)


def test_constant_features_do_not_affect_scores(spark):
    train_df = spark.range(1000).selectExpr("id % 7 AS x", "int(id % 3 = 0) AS label")
    constants = [Feature("0.3"), Feature("'organic'", prior=0.3, categorical=True)]
    scores_with_constants, baseline_scores = (
        dict(
            fit_logistic(train_df, "label", features)
            .score(train_df)
            .drop("label")
            .collect()
        )
        for features in ([Feature("x"), *constants], [Feature("x")])
    )
    assert scores_with_constants == pytest.approx(baseline_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("rows", "label", "expected"), [(0, 0, 0.5), (9, 0, 0.05), (9, 1, 0.95)]
)
def test_empty_or_single_class_data_predicts_smoothed_constant(
    spark, rows, label, expected
):
    model = fit_logistic(
        spark.range(rows).withColumn("y", lit(label)), "y", [Feature("id")]
    )
    assert model.score(spark.range(1)).first().score == pytest.approx(expected)


def first_days(data_dir):
    """Map each device to (first active date, returned within 7 days, first-day event count)."""
    columns = ["event_id", "device_id", "ts"]
    rows = complete(read_rows(EVENT_LOG, data_dir, columns), *columns)
    device_stats = {}
    for device, device_rows in group_by(rows, lambda row: row["device_id"]).items():
        dates = sorted(row["ts"].date() for row in device_rows)
        returned = any(1 <= (date - dates[0]).days <= 7 for date in dates)
        device_stats[device] = (dates[0], int(returned), dates.count(dates[0]))
    return device_stats


@pytest.mark.parametrize("size", ["sample_dir", "large_sample_dir"])
def test_return_propensity_against_baselines_on_held_out_devices(spark, request, size):
    data_dir = request.getfixturevalue(size)
    device_stats = first_days(data_dir)
    predictions = models.return_propensity_model(spark, data_dir).collect()
    scores = [row.score for row in predictions]
    outcomes = [row.returned for row in predictions]
    baseline_auc = roc_auc(
        [device_stats[row.device_id][2] for row in predictions], outcomes
    )
    assert roc_auc(scores, outcomes) > baseline_auc - 0.02
    base_rate = np.mean(
        [
            returned
            for first_date, returned, _ in device_stats.values()
            if first_date <= day("2024-01-24")
        ]
    )
    assert mean_squared_error(scores, outcomes) < mean_squared_error(
        base_rate, outcomes
    )


def test_return_propensity_scores_every_device_using_only_first_day_features(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=2))
    predictions = models.return_propensity_model(spark, data_dir).collect()
    expected = [(device, *stats[:2]) for device, stats in first_days(data_dir).items()]
    assert_same_rows(
        [row[:3] for row in predictions],
        [row for row in expected if day("2024-02-01") <= row[1] <= day("2024-03-31")],
    )

    next_days = [
        (row.device_id, str(row.first_date + dt.timedelta(1))) for row in predictions
    ]
    write_tables(
        tmp_path,
        event_log=[
            event("edit_share", *next_day, account_id=1) for next_day in next_days
        ],
        installs=[install(*next_day, channel="ads") for next_day in next_days],
    )
    rescored_df = models.return_propensity_model(spark, data_dir)
    assert_same_rows(
        rescored_df,
        [(row.device_id, row.first_date, 1, row.score) for row in predictions],
    )


def get_editing_units(data_dir):
    """Yield (date, device, session, completed, entry origin) per unit entering the edit funnel."""
    columns = ["event_id", "event_name", "device_id", "session_id", "ts", "origin"]
    rows = complete(read_rows(EVENT_LOG, data_dir, columns), "device_id", "ts")
    for (device, session, date), unit_rows in group_by(rows, unit_of).items():
        if entries := sort_events(
            row for row in unit_rows if row["event_name"] == "editor_open"
        ):
            completed = (
                len(match_funnel_chain(unit_rows, build_name_matchers(*EDIT_FUNNEL)))
                == 3
            )
            yield date, device, session, int(completed), entries[0]["origin"]


@pytest.mark.parametrize("size", ["sample_dir", "large_sample_dir"])
def test_completion_model_beats_per_origin_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    units_by_holdout = group_by(
        get_editing_units(data_dir), lambda unit: unit[0] >= day("2024-02-01")
    )
    train_by_origin = group_by(units_by_holdout[False], lambda unit: unit[4])
    base_rates = {
        origin: np.mean([unit[3] for unit in units])
        for origin, units in train_by_origin.items()
    }
    *_, outcomes, origins = zip(*units_by_holdout[True])
    baseline_mse = mean_squared_error(
        [base_rates.get(origin, 0.5) for origin in origins], outcomes
    )
    predictions = models.funnel_completion_model(spark, data_dir).collect()
    assert (
        mean_squared_error(
            [row.score for row in predictions], [row.completed for row in predictions]
        )
        < baseline_mse
    )


def test_completion_model_scores_every_unit_without_leakage(spark, awkward_dir):
    start = day("2024-02-01")
    cutoff = day("2024-03-03")
    events_df = EVENT_LOG.read(spark, awkward_dir)
    scored_df = predict_funnel_completion(events_df, EDIT_FUNNEL, start)
    expected = [unit[:4] for unit in get_editing_units(awkward_dir) if unit[0] >= start]
    assert_same_rows(scored_df.filter("score BETWEEN 0 AND 1").drop("score"), expected)

    without_later_saves_df = events_df.filter(
        f"NOT (event_name = 'edit_save' AND ts >= '{cutoff}')"
    )
    rescored_df = predict_funnel_completion(without_later_saves_df, EDIT_FUNNEL, start)
    scores_through_cutoff = (
        df.filter(f"date <= '{cutoff}'").drop("completed")
        for df in (rescored_df, scored_df)
    )
    assert_same_rows(*scores_through_cutoff)


def compute_inertia(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * np.sum(labels == k) for k in set(labels)
    )


def run_lloyd_kmeans(points, centroids):
    for _ in range(30):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


def test_segment_inertia_is_close_to_best_of_random_restarts(spark, data_dir):
    rows = complete(read_rows(EVENT_LOG, data_dir), "device_id")
    activities = [row for row in rows if row["event_name"] in models.ACTIVITIES]
    activities_by_device = group_by(activities, lambda row: row["device_id"])
    expected_shares = [
        (
            device,
            *(
                sum(map(matcher, device_rows)) / len(device_rows)
                for matcher in build_name_matchers(*models.ACTIVITIES)
            ),
        )
        for device, device_rows in activities_by_device.items()
    ]
    assignments = models.device_behaviour_segments(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in assignments], expected_shares)

    points = np.array([row[1:-1] for row in assignments])
    labels = np.array([row[-1] for row in assignments])
    rng = np.random.default_rng(0)
    restarts = (run_lloyd_kmeans(points, rng.choice(points, 4)) for _ in range(40))
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(points, labels) < 1.03 * min(
        compute_inertia(points, run_labels) for run_labels in restarts
    )

    repartitioned_df = EVENT_LOG.read(spark, data_dir).repartition(7)
    assert_same_rows(
        segment_devices_by_behaviour(repartitioned_df, models.ACTIVITIES), assignments
    )


def test_fit_centroids_recovers_tight_clusters_in_large_dataset(spark):
    centroid_sql = "array(0.50, 0.50, 0.50, 0.50, 0.50, 0.51, 0.52, 0.53)[int(id % 8)]"
    points_df = spark.range(80_000).selectExpr(
        f"{centroid_sql} + {uniform_noise_sql('x')} / 500 AS x",
        f"{uniform_noise_sql('y')} / 500 AS y",
    )
    centroids = fit_centroids(points_df, ["x", "y"], k=4, seed=0)
    assert sorted(centroids[:, 0]) == pytest.approx(
        [0.501, 0.511, 0.521, 0.531], abs=1e-4
    )


def test_fit_centroids_warns_when_not_converged(spark):
    points_df = spark.range(500).selectExpr(
        f"{uniform_noise_sql('x')} AS x", f"{uniform_noise_sql('y')} AS y"
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_centroids(points_df, ["x", "y"], k=4, seed=0, max_passes=2)


def test_segmentation_separates_nearly_identical_devices(spark):
    search_counts = {"a": 40, "b": 40, "c": 41, "d": 42}
    rows = [
        event("search", device, None)
        for device, n in search_counts.items()
        for _ in range(n)
    ]
    rows += [event("feed_view", device, None) for device in search_counts]
    assignments = segment_devices_by_behaviour(
        create_dataframe(spark, EVENT_LOG, rows), models.ACTIVITIES
    ).collect()
    segments = group_by(sorted(assignments), lambda row: row.segment).values()
    assert [[row.device_id for row in segment] for segment in segments] == [
        ["a", "b"],
        ["c"],
        ["d"],
    ]


def test_uplift_recovers_positive_and_negative_treatment_effects(spark):
    devices_df = spark.range(60_000).selectExpr(
        "string(id) AS device_id",
        f"IF({uniform_noise_sql('variant')} < 0.5, 'control', 'treatment') AS variant",
        "array('ios', 'android', NULL)[int(id % 3)] AS platform",
        "'organic' AS channel",
        "id % 7 AS active_days",
        "0 AS goal_days",
        f"""int({uniform_noise_sql("outcome")} < 0.3 + 0.02 * active_days
                + IF(variant = 'control', 0, IF(platform = 'ios', 0.2, -0.1))) AS converted""",
    )
    scored_df = predict_uplift(devices_df, "treatment")
    assert scored_df.filter("recommended != (platform <=> 'ios')").isEmpty()
    uplift_by_platform = dict(
        scored_df.groupBy("platform").agg(avg("uplift")).collect()
    )
    assert uplift_by_platform == pytest.approx(
        {"ios": 0.2, "android": -0.1, None: -0.1}, abs=0.02
    )

    negative_band, positive_band = sorted(
        evaluate_uplift_by_band(scored_df, "treatment", width=0.5).collect()
    )
    assert positive_band.control_devices + positive_band.treated_devices == 20_000
    for band, true_uplift in ((negative_band, -0.1), (positive_band, 0.2)):
        assert abs(band.observed - true_uplift) < 3 * band.standard_error < 0.025


def test_uplift_dataset_uses_pre_exposure_features_and_post_exposure_outcome(spark):
    save_times = {
        "saved before": ["2023-12-01 10:00", "2024-01-08 10:00", "2024-01-10 11:00"],
        "saves in time": ["2024-01-16 23:59"],
        "saves too late": ["2024-01-17 00:00"],
    }
    rows = [
        make_participation_event(
            device, "2024-01-10 12:00", TOOLBAR_EXPERIMENT.id, "control"
        )
        for device in save_times
    ]
    rows += [
        event("edit_save", device, ts)
        for device, times in save_times.items()
        for ts in times
    ]
    installs = [
        install("saved before", "2024-01-01", channel="ads"),
        install("saved before", "2024-01-10 13:00", channel="referral"),
    ]
    devices_df = build_uplift_dataset(
        create_dataframe(spark, EVENT_LOG, rows),
        create_dataframe(spark, INSTALLS, installs),
        TOOLBAR_EXPERIMENT,
        "edit_save",
    )
    assert_same_rows(
        devices_df.select(
            "device_id", "channel", "active_days", "goal_days", "converted"
        ),
        [
            ("saved before", "ads", 1, 1, 0),
            ("saves in time", None, 0, 0, 1),
            ("saves too late", None, 0, 0, 0),
        ],
    )


@pytest.fixture(scope="module")
def scores(spark, large_sample_dir):
    return models.experiment_uplift_model(spark, large_sample_dir)


def split_outcomes_by_arm(rows):
    """Return the conversion outcomes for the control and treatment arms, in that order."""
    return [
        [r.converted for r in rows if r.variant == arm]
        for arm in ("control", "treatment")
    ]


def test_uplift_policy_is_no_worse_than_treating_all_devices(scores):
    rows, gain = scores.collect(), 0.0
    if not_recommended := [row for row in rows if not row.recommended]:
        control, treated = split_outcomes_by_arm(not_recommended)
        gain = np.mean(control) - np.mean(treated)
    control, treated = split_outcomes_by_arm(rows)
    assert gain >= 0 and np.mean(treated) > np.mean(control)


def test_uplift_bands_match_brute_force(spark, large_sample_dir, scores):
    expected = []
    for band, rows in sorted(
        group_by(scores.collect(), lambda row: row.uplift // 0.02).items()
    ):
        control, treated = arms = split_outcomes_by_arm(rows)
        expected += [
            band * 0.02,
            len(control),
            len(treated),
            np.mean([r.uplift for r in rows]),
        ]
        if control and treated:
            standard_error = np.sqrt(sum(np.var(arm) / len(arm) for arm in arms))
            expected += [np.mean(treated) - np.mean(control), standard_error]
        else:
            expected += [None, None]
    bands = sorted(models.experiment_uplift_check(spark, large_sample_dir).collect())
    assert [value for band in bands for value in band] == pytest.approx(expected)


def test_uplift_report_is_calibrated_in_both_variants(scores):
    predicted = expr("IF(variant = 'control', p_control, p_treatment)")
    errors = dict(
        scores.groupBy("variant").agg(avg(predicted - col("converted"))).collect()
    )
    assert [errors["control"], errors["treatment"]] == pytest.approx([0, 0], abs=0.02)


def test_injected_conversion_drops_are_detected_and_attributed(spark):
    sessions_df = spark.range(120_000).selectExpr(
        "string(id) AS device_id",
        "'s' AS session_id",
        "int(id % 40) AS day",
        "CAST(DATE '2024-01-01' + day AS TIMESTAMP_NTZ) AS ts",
        f"IF({uniform_noise_sql('platform')} < 0.5, 'android', 'ios') AS platform",
        f"IF(day = 39 AND {uniform_noise_sql('version')} < 0.2, '2.0', '1.0') AS app_version",
        f"array('XA', 'XB', 'XC', NULL)[int(4 * {uniform_noise_sql('country')})] AS country_code",
        f"IF({uniform_noise_sql('origin')} < 0.3, 'push', 'home') AS origin",
        f"""{uniform_noise_sql("outcome")} < CASE
                WHEN day = 20 AND platform = 'android' AND country_code = 'XB' THEN 0.1
                WHEN day = 30 THEN 0.3
                WHEN app_version = '2.0' THEN 0.2
                WHEN origin = 'push' THEN 0.5
                ELSE 0.7 END AS buys""",
    )
    events_df = sessions_df.selectExpr(
        "*", "explode(array('view', IF(buys, 'buy', NULL))) AS event_name"
    )
    anomalies_df = diagnose_drops(events_df, ["view", "buy"])
    assert_same_rows(
        anomalies_df.select(
            "date", "step_name", "platform", "app_version", "country_code", "origin"
        ),
        [
            (day("2024-01-21"), "buy", "android", None, "xb", None),
            (day("2024-01-31"), "buy", None, None, None, None),
            (day("2024-02-09"), "buy", None, "2.0", None, None),
        ],
    )


def test_diagnosis_detects_both_sample_incidents_without_false_positives(
    spark, sample_dir, large_sample_dir
):
    anomalies_df = models.funnel_anomaly_diagnosis(spark, large_sample_dir).select(
        "date", "platform"
    )
    android_anomalies = [
        (day(f"2024-02-{day_of_month}"), "android") for day_of_month in (20, 21, 22)
    ]
    assert_same_rows(anomalies_df, [(day("2023-12-05"), "ios"), *android_anomalies])
    assert models.funnel_anomaly_diagnosis(spark, sample_dir).isEmpty()
