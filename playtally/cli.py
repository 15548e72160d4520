"""Command-line interface. Each job and query is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from playtally.jobs import (
    archive,
    erasure,
    landing,
    late_rows,
    migration,
    previews,
    refresh,
    repair,
    staged,
)
from playtally.models import (
    account_value,
    ccu_forecast,
    cleaning,
    projection,
    propensity,
    segments,
    suspicion,
)
from playtally.plans.daily import report, series
from playtally.plans.daily.metrics import METRICS
from playtally.plans.dashboards import anomalies, breakdowns, wide
from playtally.plans.estimates import distributions, uniques
from playtally.plans.players import accounts, activity, closures, cohorts, devices
from playtally.plans.quality import exclusions, log_health, reconciliation, revisions
from playtally.plans.revenue import bridge, monetization, payers
from playtally.plans.sessions import concurrency, lengths
from playtally.session import get_session
from playtally.sources import files
from playtally.sources.logs import (
    CATALOG_PREFIX,
    Catalog,
    Files,
    Source,
    with_default_date_column,
    parse_location,
)
from playtally.streaming import replay, run

COMMANDS = (
    report.daily_report,
    report.backfill_report,
    refresh.refresh_daily_stats,
    refresh.refresh_warehouse_tables,
    refresh.backfill_daily_stats,
    refresh.catch_up_missed_days,
    late_rows.refresh_late_rows,
    migration.import_stats,
    migration.read_stats,
    staged.upsert_stats,
    repair.repair_stored_stats,
    landing.land_logs_by_day,
    archive.archive_old_logs,
    archive.archive_summary,
    erasure.erase_closed_accounts,
    *[getattr(series, metric.name) for metric in METRICS],
    log_health.log_inventory,
    log_health.log_quality_report,
    log_health.log_lateness,
    reconciliation.snapshot_reconciliation,
    reconciliation.repeated_orders,
    reconciliation.audit_stored_stats,
    revisions.report_revisions,
    exclusions.exclusion_impact,
    wide.stats_wide,
    breakdowns.report_by_location_store,
    breakdowns.period_report,
    breakdowns.hourly_load_profile,
    anomalies.metric_anomalies,
    monetization.daily_monetization,
    monetization.cohort_revenue,
    bridge.revenue_bridge,
    payers.top_payers,
    payers.revenue_concentration,
    activity.rolling_active_users,
    activity.active_user_flow,
    activity.login_streaks,
    cohorts.signup_retention,
    cohorts.retention_by_location_store,
    cohorts.signup_funnel,
    cohorts.player_survival,
    accounts.account_summary,
    closures.net_user_base,
    closures.withdrawal_periods,
    devices.signup_device_reuse,
    devices.account_device_clusters,
    lengths.paired_sessions,
    lengths.play_time_by_calendar_day,
    lengths.session_length_percentiles,
    concurrency.ccu_from_sessions,
    concurrency.time_weighted_ccu,
    concurrency.ccu_sampling_gaps,
    uniques.approx_daily_uniques,
    uniques.approx_rolling_active_users,
    uniques.summarise_active_users,
    uniques.rolling_users_from_summaries,
    distributions.approx_session_percentiles,
    distributions.approx_heavy_devices,
    projection.active_user_projection,
    propensity.churn_scores,
    propensity.first_purchase_scores,
    account_value.account_value_forecast,
    segments.player_segments,
    ccu_forecast.ccu_forecast,
    suspicion.suspicious_accounts,
    cleaning.cleaned_report,
    run.keep_stats_current,
    run.keep_table_current,
    run.read_live_table,
    previews.preview_refresh,
    previews.preview_backfill,
    previews.preview_catch_up,
    previews.preview_late_rows,
    previews.preview_upsert,
    previews.preview_rejected_batches,
    previews.preview_repair,
    previews.preview_erasure,
    previews.preview_archiving,
    replay.stream_daily_stats,
    replay.stream_account_days,
    replay.stream_login_visits,
    replay.stream_hourly_revenue,
    replay.stream_early_purchases,
    replay.stream_ccu_windows,
    replay.stream_withdrawal_state,
)


def _source(text: str) -> Source:
    """Parse a source argument: a folder, a catalog database, or a JSON file mapping table names to locations."""
    if not text.endswith(".json"):
        return parse_location(text)
    try:
        tables = json.loads(Path(text).read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {text}: {error}") from error
    if not isinstance(tables, dict):
        raise argparse.ArgumentTypeError(f"{text} must map table names to locations")
    return {name: _parse_location(name, entry) for name, entry in tables.items()}


def _parse_location(name: str, entry: object) -> str | Catalog | Files:
    match entry:
        case str():
            return parse_location(entry)
        case {"path": str(), **rest} if rest.keys() <= {
            "format",
            "options",
            "date_column",
        }:
            return Files(**entry)
    raise argparse.ArgumentTypeError(
        f"{name} needs a path, and may have a format, options and a date_column"
    )


# argparse settings by type annotation. Parameters of other types are not exposed and keep their defaults.
_OPTIONS = {
    "Source": {
        "type": _source,
        "help": f"a folder of tables, {CATALOG_PREFIX}DATABASE, or a .json file of locations",
    },
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
    "tuple[date, date]": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
}


def build_parser(functions: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Daily statistics and player analytics on Spark."
    )
    parser.add_argument(
        "--spark-log-level",
        default="ERROR",
        metavar="LEVEL",
        help="default: %(default)s",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for function in functions:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, function)
    return parser


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        option = _OPTIONS.get(parameter.annotation.removesuffix(" | None"))
        if option is None:
            continue
        if parameter.default is parameter.empty:
            option = {"required": True, **option}
        elif parameter.default is not None:
            option = {
                "default": parameter.default,
                "help": "default: %(default)s",
                **option,
            }
        subparser.add_argument(f"--{name.replace('_', '-')}", **option)
    if "source" in signature.parameters and "date_column" not in signature.parameters:
        help_text = "the date column by which the logs are partitioned"
        subparser.add_argument(
            "--date-column", dest="source_date_column", metavar="NAME", help=help_text
        )
    if signature.return_annotation == "DataFrame":
        subparser.add_argument(
            "--output", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="without --output, print this many rows",
        )
    subparser.set_defaults(function=function, output=None, show=50)


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid arguments or tables."""
    args = vars(build_parser(commands).parse_args(argv))
    function, output_path, num_rows = (
        args.pop(name) for name in ("function", "output", "show")
    )
    if date_column := args.pop("source_date_column", None):
        args["source"] = with_default_date_column(args["source"], date_column)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    spark = get_session()
    spark.sparkContext.setLogLevel(args.pop("spark_log_level"))
    if output_path and files.exists(spark, output_path):
        return _report_error(f"{output_path} already exists")
    try:
        result = function(spark, **args)
    except ValueError as error:
        return _report_error(str(error))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return _report_error(
            f"a table lacks the column {error.getMessageParameters()['objectName']}, which is needed here"
        )

    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=40)
    elif result is not None:
        print("dates written:", " ".join(map(str, result)) or "none")
    return 0


def _report_error(message: str) -> int:
    print(f"playtally: {message}", file=sys.stderr)
    return 2
