"""Test the standard reports against their reference SQL queries."""

import pytest

from footfall.reports import get_standard_reports
from tests.compare import assert_matches_sql, read_report_sql

REPORTS = get_standard_reports()
WITH_SQL = [name for name, report in REPORTS.items() if read_report_sql(report)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, data_dir), data_dir, read_report_sql(REPORTS[name])
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_event_log(spark, empty_dir, name):
    report_df = REPORTS[name](spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(report_df, empty_dir, read_report_sql(REPORTS[name]))
    elif name in ("sampled_funnel", "saved_funnels_report"):
        assert {row[-1] for row in report_df.collect()} == {0}
    else:
        assert report_df.collect() == []
