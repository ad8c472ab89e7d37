import itertools
import shlex

import pytest
from pyspark.errors import AnalysisException

from footfall.cli import main
from tests.builders import day, event, install, make_participation_event, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def tables(tmp_path):
    events = [
        make_participation_event("d1", "2024-01-01 09:00", "exp", "A"),
        event("view", "d1", "2024-01-01 10:00", origin="home"),
        event("buy", "d1", "2024-01-01 10:01"),
        event("view", "d2", "2024-01-01 10:00", origin="push"),
        event("view", "d2", "2024-01-09 10:00", origin="home"),
    ]
    return write_tables(
        tmp_path / "data", event_log=events, installs=[install("d1", "2024-01-01")]
    )


@pytest.fixture
def run(spark, tables, tmp_path):
    output_dirs = (str(tmp_path / f"output-{n}") for n in itertools.count())

    def run_command(line):
        output_dir = next(output_dirs)
        main([*shlex.split(line), "--data", tables, "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "funnel --step view --step buy --end 2024-01-01",
            [(day("2024-01-01"), "new", 1, 1), (day("2024-01-01"), "old", 1, 0)],
        ),
        (
            """funnel --step view "origin = 'home'" --step buy --by --view rates""",
            [(1.0, 0.5)],
        ),
        ("funnel --step view --by origin --days 3 --as-of 2024-01-10", [("home", 1)]),
        (
            "experiment exp --step view --step buy --by variant --view counts",
            [("A", 1, 1)],
        ),
        (
            "experiment exp --step view --step buy --view flags --grain device",
            [("d1", "s1", None, None, day("2024-01-01"), "new", "A", 1, 1)],
        ),
        ("retention view --start 2024-01-01 --end 2024-01-14", [("week0", 2, 1)]),
        ("report install_dates", [("d1", day("2024-01-01"))]),
    ],
)
def test_commands(run, line, expected):
    assert_same_rows(run(line), expected)


def test_events_round_trip_through_event_store(run, tmp_path):
    run(f"report event_store_load --store {tmp_path}/store")
    result = run(
        f"""events view --where "origin = 'push'" --event-store {tmp_path}/store"""
    )
    assert_same_rows(
        result.select("device_id", "event_date"), [("d2", day("2024-01-01"))]
    )


def test_named_load_is_idempotent(run, tmp_path):
    line = f"load daily-funnel --store {tmp_path}/store --name monday --step view --step buy"
    assert_same_rows(run(line), run(line))


def test_prints_results_when_output_dir_is_omitted(spark, tables, capsys):
    main(["events", "buy", "--data", tables])
    main(["list"])
    stdout = capsys.readouterr().out
    assert "2024-01-01 10:01:00" in stdout and "retention_weekly_matrix" in stdout


def test_existing_output_dir_is_not_overwritten(spark, tables):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["events", "--data", tables, "--output", tables])


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("retention view --start soon --end 2024-01-01", "soon"),
        ("retention view", "expected a date"),
        ("funnel", "--step"),
        ("funnel --step view --days 3 --start 2024-01-01", "either"),
        ("report nothing", "no report"),
        ("report day_span --store somewhere", "keeps no store"),
        ("report day_span --every '1 minute'", "not a stream"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
