"""An incremental daily funnel report that handles new and late-arriving events and installs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.incremental.job import MARK_COLUMNS, IncrementalJob, step_count_table
from footfall.operators.events import StepLike, as_steps, filter_attributable_events
from footfall.operators.funnels import (
    build_step_counts,
    match_step_events,
    aggregate_steps,
    build_units_from_matches,
)
from footfall.operators.installs import tag_new_old
from footfall.plans.joins import plain_join
from footfall.sources.job_store import Commit, JobStore, Table

# Matched step events, plus install dates stored as rows with a null step.
_FACTS = Table("facts", MARK_COLUMNS, dated_by="date")


class DailyFunnel(IncrementalJob):
    """Maintain the number of units reaching each funnel step by ``date`` and ``new_old``.

    A date's rows depend only on that date's events and installs. Each load therefore recomputes
    and replaces only the affected dates, regardless of their age.
    """

    def __init__(self, store: JobStore, steps: Sequence[StepLike]):
        super().__init__(store, as_steps(steps))
        self._steps = steps
        self.output = step_count_table(
            "report", {"date": "date", "new_old": "string"}, steps
        )

    def load(self, load_name: str, events: DataFrame, installs: DataFrame) -> None:
        """Ingest the events and app installs received since the last load."""
        install_dates_df = filter_attributable_events(installs).selectExpr(
            "device_id", "date(ts) AS date"
        )
        step_matches_df = match_step_events(
            filter_attributable_events(events), self._steps
        )
        self.apply(
            load_name,
            step_matches_df.unionByName(install_dates_df, allowMissingColumns=True),
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        new_facts_df = commit.append(_FACTS, batch_df)
        affected_dates_df = new_facts_df.select("date")
        facts_df = self.store.read(_FACTS, dates=affected_dates_df).union(new_facts_df)
        units_df = build_units_from_matches(
            facts_df.filter("step IS NOT NULL"), len(self._steps)
        )
        daily_counts_df = units_df.groupBy("device_id", "date").agg(
            *build_step_counts(self._steps)
        )
        installs = facts_df.filter("step IS NULL").selectExpr("device_id", "date AS ts")
        tagged_df = tag_new_old(daily_counts_df, installs, plain_join)
        report_df = aggregate_steps(tagged_df, self._steps, ["date", "new_old"])
        commit.replace(
            self.output, self.store.read(self.output, keys=affected_dates_df), report_df
        )
