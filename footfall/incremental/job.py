"""Base class and shared helpers for incremental jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.text import quoted
from footfall.operators.events import StepLike, as_steps
from footfall.operators.funnels import validate_step_labels
from footfall.sources.job_store import FOLDER_COLUMNS, Commit, JobStore, Table

logger = logging.getLogger(__name__)

MARK_COLUMNS = "device_id string, session_id string, date date, step int, time bigint"


class IncrementalJob(ABC):
    """Base class for jobs that merge each named load into the ``output`` table exactly once.

    ``settings`` are the parameters that define the semantics of the stored rows. A store written
    with different settings is rejected, because mixing the two would silently corrupt the result.
    """

    output: Table

    def __init__(self, store: JobStore, *settings: object):
        store.claim(repr((type(self).__name__, *settings)))
        self.store = store

    def result(self) -> DataFrame:
        """Return the output table as of the last committed load."""
        return self.store.read(self.output)

    def apply(self, load_name: str, batch_df: DataFrame) -> bool:
        """Merge a prepared batch into the tables. Return False if the load is already committed."""
        if self.store.has(load_name):
            logger.info(
                "Skipped the load %.80r, which %s holds already",
                load_name,
                self.store.path,
            )
            return False
        with self.store.commit(load_name) as commit:
            self.revise(commit, batch_df)
        logger.info("Committed the load %.80r to %s", load_name, self.store.path)
        return True

    @abstractmethod
    def revise(self, commit: Commit, batch_df: DataFrame) -> None:
        """Write the changes for ``batch_df``. Store reads still return the pre-commit state."""


def step_count_table(
    name: str,
    group_schema: dict[str, str],
    steps: Sequence[StepLike],
    bucketed_by: str | None = None,
) -> Table:
    """Define a table with the ``group_schema`` columns (name to type) and one count per step."""
    if len(steps) < 2:
        raise ValueError("a stored funnel needs at least two steps")
    validate_step_labels(steps, [*group_schema, *FOLDER_COLUMNS])
    count_cols = tuple(step.name for step in as_steps(steps))
    column_types = group_schema | dict.fromkeys(count_cols, "bigint")
    schema = ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in column_types.items()
    )
    return Table(name, schema, sums=count_cols, bucketed_by=bucketed_by)
