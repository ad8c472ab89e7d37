"""Funnels, experiments and retention over an event log."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import as_date
from footfall.functions.text import parse_predicate
from footfall.incremental.daily_funnel import DailyFunnel
from footfall.incremental.device_sketches import DeviceSketches
from footfall.incremental.first_seen import FirstSeen
from footfall.operators.calendar import get_trailing_window_bounds
from footfall.operators.events import Step, in_window, select_events
from footfall.operators.experiments import experiment_flags, experiment_report
from footfall.operators.exposure import FROM_EVENTS, MODES, Experiment
from footfall.operators.funnels import GRAINS, funnel_flags, funnel_report
from footfall.operators.installs import app_installs
from footfall.operators.retention import LOOKBACK_DAYS, Retention
from footfall.reports import get_standard_reports
from footfall.reports.settings import APP
from footfall.session import build_session
from footfall.sources.event_store import EventStore
from footfall.sources.job_store import JobStore
from footfall.sources.tables import EVENT_LOG, INSTALLS

_RETENTION_VIEWS = {
    "rows": Retention.rows,
    "returned-days": Retention.returned_days,
    "daily-counts": Retention.daily_counts,
    "weekly-counts": Retention.weekly_counts,
    "daily-matrix": Retention.daily_matrix,
    "weekly-matrix": Retention.weekly_matrix,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write its result to ``--output`` or print its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, report in get_standard_reports().items():
            print(f"{name:32}{report.__doc__}")
        return

    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as error:
        parser.error(str(error))
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.event_store:
        return EventStore(spark, args.event_store).events()
    return EVENT_LOG.read(spark, args.data)


def _installs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return app_installs(INSTALLS.read(spark, args.data), args.app)


def _resolve_date_range(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[dt.date | None, dt.date | None]:
    if args.days is None:
        return args.start, args.end
    if args.start or args.end:
        raise ValueError("give either --days or --start and --end")
    return get_trailing_window_bounds(spark, args.days, args.go_back, args.as_of)


def _steps(args: argparse.Namespace) -> list[Step]:
    if not args.step or any(len(parts) > 3 for parts in args.step):
        raise ValueError("give each step as --step EVENT [PREDICATE [LABEL]]")
    return [Step(*parts) for parts in args.step]


def _funnel_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = {"grain": args.grain}
    if args.view != "flags":
        options |= {"by": args.by, "rates": args.view == "rates"}
    if args.view == "flags" or "new_old" in args.by:
        options["installs"] = _installs(spark, args)
    return options


def _run_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    events = in_window(_events(spark, args), *_resolve_date_range(spark, args))
    if args.event is None:
        return events.filter(parse_predicate(args.where))
    return select_events(events, Step(args.event, args.where))


def _run_funnel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build_view = funnel_flags if args.view == "flags" else funnel_report
    date_range = _resolve_date_range(spark, args)
    options = _funnel_options(spark, args)
    return build_view(_events(spark, args), _steps(args), *date_range, **options)


def _run_experiment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build_view = experiment_flags if args.view == "flags" else experiment_report
    experiment = Experiment(args.id, args.mode, like=args.like)
    options = _funnel_options(spark, args) | {"dated": not args.undated}
    return build_view(
        _events(spark, args),
        experiment,
        _steps(args),
        *_resolve_date_range(spark, args),
        **options,
    )


def _run_retention(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    action = Step(args.event, args.where)
    date_range = _resolve_date_range(spark, args)
    retention = Retention(_events(spark, args), action, *date_range, args.lookback)
    return _RETENTION_VIEWS[args.view](retention)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = get_standard_reports().get(args.name)
    if report is None:
        raise ValueError(
            f"there is no report {args.name!r}; the list command names them all"
        )
    options = {}
    report_params = inspect.signature(report).parameters
    if args.store:
        if "store_dir" not in report_params:
            raise ValueError(f"the report {args.name} keeps no store")
        options["store_dir"] = args.store
    if args.every:
        if "every" not in report_params:
            raise ValueError(f"the report {args.name} is not a stream")
        options["every"] = args.every
    return report(spark, args.data, **options)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = JobStore(spark, args.store)
    events = EVENT_LOG.read(spark, args.data)
    if args.table == "daily-funnel":
        job = DailyFunnel(store, _steps(args))
        job.load(args.name, events, _installs(spark, args))
        return job.result()
    if args.table == "first-seen":
        job = FirstSeen(store)
        job.load(args.name, events)
        return job.result()
    job = DeviceSketches(store)
    job.load(args.name, events)
    return job.active_devices()


def _add_window_args(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("date window, inclusive")
    group.add_argument("--start", type=as_date, metavar="DATE")
    group.add_argument("--end", type=as_date, metavar="DATE")
    group.add_argument(
        "--days", type=int, help="instead: start this many days before the end"
    )
    group.add_argument(
        "--go-back", type=int, default=1, help="end this many days before --as-of"
    )
    group.add_argument("--as-of", type=as_date, metavar="DATE", help="default: today")
    subparser.add_argument(
        "--event-store", metavar="PATH", help="read events from this store"
    )


def _add_step_args(subparser: argparse.ArgumentParser) -> None:
    step_help = "EVENT [PREDICATE [LABEL]]; give it once per step, in order"
    subparser.add_argument(
        "--step", nargs="+", action="append", metavar="PART", help=step_help
    )
    subparser.add_argument(
        "--app", default=APP, help="whose installs make a device new"
    )


def _add_funnel_args(
    subparser: argparse.ArgumentParser, default_group_by: list[str], default_view: str
) -> None:
    _add_window_args(subparser)
    _add_step_args(subparser)
    subparser.add_argument(
        "--grain",
        choices=GRAINS,
        default="session",
        help="device: each day's first session only",
    )
    subparser.add_argument(
        "--by",
        nargs="*",
        default=default_group_by,
        metavar="COLUMN",
        help=f"default: {' '.join(default_group_by)}",
    )
    subparser.add_argument(
        "--view",
        choices=("flags", "counts", "rates"),
        default=default_view,
        help=f"default: {default_view}",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the standard reports")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the tables"
        )
        subparser.add_argument(
            "--output", metavar="PATH", help="a new folder for the whole result"
        )
        subparser.add_argument(
            "--format", default="parquet", help="of --output; default: parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    events = add_command(
        "events", _run_events, "select events by name, predicate and date"
    )
    events.add_argument("event", nargs="?", help="default: all names")
    events.add_argument("--where", metavar="PREDICATE")
    _add_window_args(events)

    funnel = add_command(
        "funnel", _run_funnel, "count the sessions that pass steps in order"
    )
    _add_funnel_args(funnel, ["date", "new_old"], "counts")

    experiment = add_command(
        "experiment", _run_experiment, "compare a funnel across variants"
    )
    experiment.add_argument("id")
    experiment.add_argument(
        "--mode", choices=MODES, default=FROM_EVENTS, help="E: events, H: tags"
    )
    experiment.add_argument(
        "--like", action="store_true", help="the id is a LIKE pattern"
    )
    experiment.add_argument(
        "--undated", action="store_true", help="count days before exposure"
    )
    _add_funnel_args(experiment, ["date", "variant", "new_old"], "rates")

    retention = add_command(
        "retention", _run_retention, "follow first-time devices over time"
    )
    retention.add_argument("event")
    retention.add_argument("--where", metavar="PREDICATE")
    retention.add_argument(
        "--lookback", type=int, default=LOOKBACK_DAYS, metavar="DAYS"
    )
    retention.add_argument("--view", choices=_RETENTION_VIEWS, default="weekly-matrix")
    _add_window_args(retention)

    report = add_command(
        "report", _run_report, "run a standard report or streaming job"
    )
    report.add_argument("name")
    report.add_argument(
        "--store", metavar="PATH", help="where a job keeps its tables between runs"
    )
    report.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, as '5 minutes'"
    )

    load = add_command(
        "load", _run_load, "merge the rows in --data into a stored table"
    )
    load.add_argument(
        "table", choices=("daily-funnel", "first-seen", "device-sketches")
    )
    load.add_argument("--store", required=True, metavar="PATH")
    load.add_argument(
        "--name", required=True, help="of this load; a known name is skipped"
    )
    _add_step_args(load)
    return parser
