"""Product analytics on Spark: funnels, experiments and retention over an event log."""

from footfall.operators.events import Step, in_window, select_events
from footfall.operators.experiments import experiment_flags, experiment_report
from footfall.operators.exposure import Experiment, exposures, members
from footfall.operators.funnels import funnel_flags, funnel_report
from footfall.operators.installs import app_installs
from footfall.operators.retention import Retention
from footfall.session import build_session

__all__ = [
    "Experiment",
    "Retention",
    "Step",
    "app_installs",
    "build_session",
    "experiment_flags",
    "experiment_report",
    "exposures",
    "funnel_flags",
    "funnel_report",
    "in_window",
    "members",
    "select_events",
]
