"""Standard extracts and audits of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from footfall.functions.text import is_json
from footfall.operators import installs
from footfall.operators.events import Step, in_window, select_events
from footfall.operators.identity import build_identity_groups
from footfall.operators.quality import audit_event_quality
from footfall.reports.inputs import read_app_installs
from footfall.reports.settings import END, START
from footfall.sources.tables import EVENT_LOG

MOBILE_CROPPING = Step(
    "tool_apply",
    f"""lower(platform) IN ('android', 'ios')
        AND origin != 'push'
        AND get_json_object(props, '$.tool') IN ('crop', 'cutout')
        AND {is_json("props")}""",
)


def event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``editor_open`` events in the reporting period, with all columns."""
    return select_events(EVENT_LOG.read(spark, data_dir), "editor_open", START, END)


def event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cropping tool events on mobile, excluding sessions started by a push notification."""
    crop_events = select_events(
        EVENT_LOG.read(spark, data_dir), MOBILE_CROPPING, START, END
    )
    return crop_events.select(
        "event_id", "device_id", "session_id", "ts", "platform", "origin", "props"
    )


def install_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct app install dates for each device."""
    return installs.install_dates(read_app_installs(spark, data_dir))


def new_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event in the reporting period by whether its device installed the app that day."""
    events = in_window(EVENT_LOG.read(spark, data_dir), START, END)
    dated_events = events.withColumn("date", to_date("ts"))
    tagged_events = installs.tag_new_old(
        dated_events, read_app_installs(spark, data_dir)
    )
    return tagged_events.select(
        "event_id", "event_name", "device_id", "date", "new_old"
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicates, missing keys, late arrivals and clock skew per arrival date and platform."""
    return audit_event_quality(EVENT_LOG.read(spark, data_dir))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to its identity group: the devices linked to it through shared accounts."""
    groups = build_identity_groups(EVENT_LOG.read(spark, data_dir))
    return groups.select("device_id", "group_id", "group_devices", "group_accounts")
