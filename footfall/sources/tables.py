"""Input tables, read from ``<data_dir>/<name>.parquet`` in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.folders import is_file


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        path = self.path(data_dir)
        if is_file(spark, path):
            # The file stream source rejects a single-file path, but accepts a glob that matches it.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path)


EVENT_LOG = InputTable(
    "event_log",
    """event_id bigint, event_name string, device_id string, session_id string,
       ts timestamp_ntz, received_ts timestamp_ntz, platform string, country_code string,
       experiment_id string, variant string,
       experiments array<struct<name: string, variant: string>>,
       account_id bigint, app_version string, origin string, price_cents int, props string""",
)
INSTALLS = InputTable(
    "installs",
    """device_id string, app string, ts timestamp_ntz, received_ts timestamp_ntz,
       platform string, channel string""",
)
DATE_RANGES = InputTable(
    "date_ranges",
    """range_id bigint, event_name string, start_date string, end_date string,
       n_days int, go_back int, requested_on date""",
)
COUNTRIES = InputTable(
    "countries", "country_code string, country_name string, region_name string"
)
FUNNEL_SPECS = InputTable(
    "funnel_specs",
    """funnel_name string, steps array<struct<event_name: string, predicate: string>>,
       start_date date, end_date date""",
)
EXPERIMENT_SPECS = InputTable(
    "experiment_specs",
    """experiment_id string, exposure_mode string, start_date date, end_date date,
       step_events array<string>, arms array<struct<variant: string, weight: int>>""",
)

INPUT_TABLES = (
    EVENT_LOG,
    INSTALLS,
    DATE_RANGES,
    COUNTRIES,
    FUNNEL_SPECS,
    EXPERIMENT_SPECS,
)
