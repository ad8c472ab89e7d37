"""Persisted daily sketches for estimating active devices in any window without the event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.incremental.job import IncrementalJob
from footfall.operators.approximate import (
    estimate_active_devices,
    build_daily_device_sketches,
)
from footfall.sources.job_store import Commit, Table


class DeviceSketches(IncrementalJob):
    """Store one fixed-size sketch per event name and date for each load."""

    output = Table("sketches", "event_name string, date date, sketch binary")

    def load(self, load_name: str, events: DataFrame) -> None:
        """Append a load's sketches. Late rows add another sketch for their date, merged on read."""
        self.apply(load_name, build_daily_device_sketches(events))

    def active_devices(self, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate distinct devices per event and date over trailing ``windows``, given in days."""
        return estimate_active_devices(self.result(), windows)

    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.append(self.output, batch_df)
