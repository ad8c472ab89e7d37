"""Streaming funnels that handle late and out-of-order steps and exposures.

Each batch recomputes only the funnel units it has events for. Their previous counts are retracted
from the result and replaced with the updated counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from footfall.incremental.job import MARK_COLUMNS, step_count_table
from footfall.operators.events import StepLike, as_steps, filter_attributable_events
from footfall.operators.exposure import (
    Experiment,
    join_after_exposure,
    get_first_exposures,
    get_experiment_exposures,
)
from footfall.operators.funnels import (
    UNIT_KEYS,
    build_step_counts,
    match_step_events,
    aggregate_steps,
    build_units_from_matches,
)
from footfall.plans.joins import plain_join
from footfall.sources.job_store import Commit, JobStore, Table
from footfall.streaming.job import StreamingJob


def _count_units(
    matches: DataFrame, steps: Sequence[StepLike], by: Sequence[str]
) -> DataFrame:
    return (
        build_units_from_matches(matches, len(steps))
        .groupBy(*by)
        .agg(*build_step_counts(steps))
    )


def _get_earliest_exposures(exposures: DataFrame) -> DataFrame:
    return get_first_exposures(exposures.withColumnRenamed("exp_date", "ts"))


class StreamingFunnel(StreamingJob):
    """Count units reaching each step, per ``date`` and the entry event's ``by`` string columns."""

    def __init__(
        self, store: JobStore, steps: Sequence[StepLike], by: Sequence[str] = ()
    ):
        super().__init__(store, as_steps(steps), list(by))
        self._steps, self._by = steps, by
        schema = ", ".join([MARK_COLUMNS, *(f"{name} string" for name in by)])
        self._marks = Table("marks", schema, dated_by="date")
        key_types = {"date": "date"} | dict.fromkeys(by, "string")
        self.output = step_count_table("report", key_types, steps)

    def prepare(self, events: DataFrame) -> DataFrame:
        return match_step_events(
            filter_attributable_events(events), self._steps, self._by
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        new_matches = commit.append(self._marks, batch_df)
        affected_keys = new_matches.select(*UNIT_KEYS)
        stored_matches = self.store.read(
            self._marks, dates=affected_keys.select("date"), keys=affected_keys
        )
        group_cols = ["date", *self._by]
        commit.replace(
            self.output,
            _count_units(stored_matches, self._steps, group_cols),
            _count_units(
                stored_matches.unionByName(new_matches), self._steps, group_cols
            ),
        )


class StreamingExperimentFunnel(StreamingJob):
    """Count units from exposed devices reaching each step, per ``date`` and ``variant``.

    Step counts are also stored per device and day, regardless of exposure. When a late exposure
    changes a device's exposure date or variant, only those few pre-aggregated rows are
    reattributed, without rereading the device's events.
    """

    # Holds both step matches and exposure events. Exposure rows have a null step.
    _facts = Table("facts", f"{MARK_COLUMNS}, variant string", dated_by="date")
    _exposures = Table(
        "exposures",
        "device_id string, exp_date date, variant string",
        bucketed_by="device_id",
    )

    def __init__(
        self, store: JobStore, experiment: Experiment, steps: Sequence[StepLike]
    ):
        super().__init__(store, experiment, as_steps(steps))
        self._experiment = experiment.for_funnel(steps)
        self._steps = steps
        key_types = {"device_id": "string", "date": "date"}
        self._days = step_count_table(
            "device_days", key_types, steps, bucketed_by="device_id"
        )
        self.output = step_count_table(
            "report", {"date": "date", "variant": "string"}, steps
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        events = filter_attributable_events(events)
        exposure_events = get_experiment_exposures(events, self._experiment).select(
            "device_id", to_date("ts").alias("date"), "variant"
        )
        return match_step_events(events, self._steps).unionByName(
            exposure_events, allowMissingColumns=True
        )

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        new_facts = commit.append(self._facts, batch_df)
        device_day_deltas = self._revise_days(
            commit, new_facts.filter("step IS NOT NULL").drop("variant")
        )
        exposure_events = new_facts.filter("step IS NULL").withColumnRenamed(
            "date", "ts"
        )
        stored_exposures = self.store.read(
            self._exposures, keys=new_facts.select("device_id")
        )
        # Most exposure events are redundant. Stored counts only need to be reattributed when a
        # device's first exposure changes.
        first_exposures = _get_earliest_exposures(
            get_first_exposures(exposure_events).unionByName(stored_exposures)
        )
        new_exposures = commit.append(
            self._exposures, first_exposures.subtract(stored_exposures)
        )

        affected_days = self.store.read(
            self._days, keys=new_exposures.select("device_id")
        )
        commit.replace(
            self.output,
            self._by_variant(affected_days, stored_exposures),
            self._by_variant(
                affected_days.unionByName(device_day_deltas),
                stored_exposures.unionByName(new_exposures),
            ),
        )

    def _revise_days(self, commit: Commit, new_matches: DataFrame) -> DataFrame:
        stored_facts = self.store.read(
            self._facts,
            dates=new_matches.select("date"),
            keys=new_matches.select(*UNIT_KEYS),
        )
        stored_matches = stored_facts.filter("step IS NOT NULL").drop("variant")
        return commit.replace(
            self._days,
            _count_units(stored_matches, self._steps, ["device_id", "date"]),
            _count_units(
                stored_matches.unionByName(new_matches),
                self._steps,
                ["device_id", "date"],
            ),
        )

    def _by_variant(self, device_days: DataFrame, exposures: DataFrame) -> DataFrame:
        exposed = join_after_exposure(
            device_days, _get_earliest_exposures(exposures), plain_join
        )
        return aggregate_steps(exposed, self._steps, ["date", "variant"])
