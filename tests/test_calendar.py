import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.operators.calendar import (
    build_date_spine,
    day_span,
    parse_date_ranges,
    get_trailing_window_bounds,
)
from footfall.sources.tables import DATE_RANGES
from tests.builders import day, create_dataframe
from tests.compare import assert_same_rows


def make_date_range_df(spark, start, end, **columns):
    return create_dataframe(
        spark, DATE_RANGES, [{"start_date": start, "end_date": end} | columns]
    )


def test_trailing_window_ends_yesterday_with_inclusive_bounds(spark):
    assert get_trailing_window_bounds(spark, 7, as_of="2024-01-31") == (
        day("2024-01-23"),
        day("2024-01-30"),
    )
    assert get_trailing_window_bounds(spark, 0, 0, "2024-01-31") == (
        day("2024-01-31"),
        day("2024-01-31"),
    )


def test_trailing_window_as_of_defaults_to_today(spark):
    before = dt.datetime.now(dt.UTC).date()
    _, end = get_trailing_window_bounds(spark, 7, go_back=0)
    assert before <= end <= dt.datetime.now(dt.UTC).date()


@pytest.mark.parametrize(
    ("start", "end", "span"),
    [
        ("2024-02-28", "2024-3-1", 2),
        ("2024-01-05", "2024-01-05", 0),
        ("2024-01-03", "2024-01-01", -2),
        ("1582-10-01", "1582-10-20", 19),
        ("0001-01-01", "9999-12-31", 3_652_058),
    ],
)
def test_date_spine_row_count_is_span_plus_one(spark, start, end, span):
    date_ranges = make_date_range_df(spark, start, end)
    assert day_span(date_ranges).first().span_days == span
    expected_days = max(span + 1, 0)
    row_count, index_sum = (
        build_date_spine(date_ranges).agg(count("*"), F.sum("day_index")).first()
    )
    assert (row_count, index_sum or 0) == (expected_days, sum(range(expected_days)))


def test_parses_custom_date_format(spark):
    parsed = parse_date_ranges(
        make_date_range_df(spark, "05/07/2023", "31/02/2024"), fmt="dd/MM/yyyy"
    )
    expected = [("invalid", day("2023-07-05"), None)]
    assert_same_rows(parsed.select("form", "from_day", "to_day"), expected)


@pytest.mark.parametrize(
    ("start", "end", "relative"),
    [
        ("2024-02-30", None, {}),
        ("2024-01-01", "", {}),
        (None, None, {"n_days": 10**9, "requested_on": day("2024-01-01")}),
    ],
)
def test_strict_mode_rejects_invalid_dates(spark, start, end, relative):
    with pytest.raises(PySparkException, match="invalid date"):
        parse_date_ranges(
            make_date_range_df(spark, start, end, **relative), strict=True
        ).count()


def test_strict_mode_accepts_all_valid_forms(spark):
    date_ranges = (
        make_date_range_df(spark, "2024-01-01", None)
        .union(make_date_range_df(spark, "2024-02-01", "2024-1-1"))
        .union(
            make_date_range_df(
                spark, "ignored", None, n_days=3, requested_on=day("2024-01-01")
            )
        )
    )
    forms = parse_date_ranges(date_ranges, strict=True).select("form")
    assert_same_rows(forms, [("single",), ("pair",), ("relative",)])
