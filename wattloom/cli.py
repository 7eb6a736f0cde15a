"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

A command exits with 1 if the job or its validation fails, and with 2 if its arguments are invalid.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.clock import DAY, as_utc, midnight, scheduled_run_times
from wattloom.jobs import (
    catch_up,
    forecasting,
    gold,
    publishing,
    stored_query,
    training,
    validation,
)
from wattloom.operators import serving
from wattloom.operators.flow_checks import CONVENTIONS, EXPECTED_NAMESPACE
from wattloom.plans.index import named_queries
from wattloom.session import build_session
from wattloom.settings import FORECAST_INTERVAL
from wattloom.sources import catalog, merges
from wattloom.sources.definition_files import (
    SUFFIXES,
    ReleaseError,
    read_definition_files,
)
from wattloom.sources.folders import Location
from wattloom.sources.landing import Landing
from wattloom.sources.snapshot import snapshot_path
from wattloom.sources.stored_queries import UnknownName
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming import consumption, ingest, requests
from wattloom.streaming.runner import read_appended

log = logging.getLogger(__name__)

VERSIONED_SPECS = {spec.name: spec for spec in catalog.VERSIONED_TABLES}
APPENDED_SPECS = {spec.name: spec for spec in catalog.APPENDED_TABLES}

STREAMS = {
    "bronze": ingest.ingest_bronze,
    "silver": ingest.upsert_silver,
    "distinct-messages": ingest.deduplicate_messages,
    "latest-values": ingest.track_latest_values,
    "heard-hours": ingest.track_heard_hours,
    "live-gold": consumption.maintain_live_gold,
    "closed-hours": consumption.emit_closed_hours,
    "interval-breaches": consumption.watch_interval_breaches,
    "request-log": requests.append_log,
    "request-errors": requests.count_errors,
}


def instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting the value to a number or timestamp where possible."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    for convert in (int, float, instant):
        try:
            return name, convert(value)
        except ValueError:
            continue
    return name, value


def option(*flags: str, **kwargs) -> tuple[tuple[str, ...], dict]:
    return flags, kwargs


WAREHOUSE_OPTION = option(
    "--warehouse", required=True, help="folder of the tables and stream checkpoints"
)
RUN_TIME_OPTION = option(
    "--run-time",
    required=True,
    type=instant,
    help="ISO time; UTC unless it names a zone",
)
DAY_OPTION = option("--day", required=True, type=date.fromisoformat)
METER_OPTION = option("--meter", type=int, help="only this meter")
OUTPUT_OPTION = option(
    "--output",
    help="write all rows to this new Parquet folder instead of showing the first",
)
EXACT_OPTION = option(
    "--exact", action="store_true", help="fit by state-space maximum likelihood"
)
OPEN_HOUR_OPTION = option(
    "--open-hour", action="store_true", help="include the hour that is still running"
)
DEFINITION_OPTIONS = (
    option("--syntax", default="json", choices=SUFFIXES),
    option(
        "--namespace",
        default=EXPECTED_NAMESPACE,
        help="the namespace that every job must name",
    ),
    option(
        "--convention",
        action="append",
        default=[],
        choices=CONVENTIONS,
        help="count this as an error too",
    ),
)
LANDING_OPTIONS = (
    option("--landing", required=True, help="file or folder of landed records"),
    option("--format", default="parquet", choices=("parquet", "json")),
)

_COMMANDS: list[tuple[Callable, tuple]] = []


def command(*options):
    """Register a ``(spark, args)`` function as a subcommand. The function returns False to signal failure."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if getattr(args, "meter", None) is not None:
        df = df.filter(F.col("meter_id") == args.meter)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(100, truncate=100)


@command(
    WAREHOUSE_OPTION,
    option("--snapshot", required=True, help="folder of NAME.parquet tables"),
)
def adopt(spark: SparkSession, args: Namespace) -> bool:
    """Initialise the warehouse tables from a snapshot, which is read in place and never modified."""
    paths = {
        spec.name: snapshot_path(args.snapshot, spec) for spec in catalog.SHARED_TABLES
    }
    available_specs = [
        spec
        for spec in catalog.SHARED_TABLES
        if Location(spark, paths[spec.name]).exists()
    ]
    warehouse = Warehouse(spark, args.warehouse, paths)
    for table in map(warehouse.table, available_specs):
        print(f"{table.spec.name}: {'exists already' if table.exists() else 'adopted'}")
        table.ensure()
    return bool(available_specs)


@command(
    option("name", choices=STREAMS),
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    option("--interval", help="like '1 minute'"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over the available landing data, or continuously with --interval."""
    STREAMS[args.name](
        Landing(args.landing, args.format, interval=args.interval),
        Warehouse(spark, args.warehouse),
    )


@command(WAREHOUSE_OPTION)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Merge new counter readings from bronze into silver."""
    ingest.promote_bronze(Warehouse(spark, args.warehouse))


@command(WAREHOUSE_OPTION, RUN_TIME_OPTION)
def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Hourly: recompute the last three hours of gold."""
    gold.refresh_trailing(Warehouse(spark, args.warehouse), args.run_time)


@command(
    WAREHOUSE_OPTION,
    option("--first-day", type=date.fromisoformat),
    option("--last-day", type=date.fromisoformat),
)
def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Recompute gold for the hours that have silver readings; other hours are left unchanged."""
    gold.rebuild(Warehouse(spark, args.warehouse), args.first_day, args.last_day)


@command(WAREHOUSE_OPTION)
def repair_gold(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the hourly rows in gold."""
    gold.repair_duplicates(Warehouse(spark, args.warehouse))


@command(WAREHOUSE_OPTION)
def check_gold(spark: SparkSession, args: Namespace) -> bool:
    """Validate the values, keys and tiers in gold; fails on any error."""
    return validation.check_gold(Warehouse(spark, args.warehouse)).passed


@command(
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    option("--run-time", type=instant, help="also issue a forecast for this time"),
)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Process the message backlog through bronze, silver and gold after an outage."""
    landing = Landing(args.landing, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    if args.run_time:
        catch_up.catch_up_and_forecast(landing, warehouse, args.run_time)
    else:
        catch_up.catch_up(landing, warehouse)


@command(
    WAREHOUSE_OPTION,
    RUN_TIME_OPTION,
    EXACT_OPTION,
    OPEN_HOUR_OPTION,
    option("--drifted-only", action="store_true"),
)
def train(spark: SparkSession, args: Namespace) -> bool:
    """Weekly: train and register each meter's model; fails if there were meters but no model."""
    job = training.retrain_drifted if args.drifted_only else training.train
    result = job(
        Warehouse(spark, args.warehouse), args.run_time, args.exact, args.open_hour
    )
    return not result.n_without_model or result.n_without_model < result.runs.count()


@command(
    WAREHOUSE_OPTION,
    RUN_TIME_OPTION,
    option(
        "--replace-hours", action="store_true", help="drop older issues of the hours"
    ),
    option(
        "--pooled-fallback",
        action="store_true",
        help="use the fleet's model where a meter has none",
    ),
    OPEN_HOUR_OPTION,
)
def forecast(spark: SparkSession, args: Namespace) -> bool:
    """Six-hourly: score, test for drift and forecast; fails if there were meters but no forecast."""
    result = forecasting.run_forecast(
        Warehouse(spark, args.warehouse),
        args.run_time,
        keep_issues=not args.replace_hours,
        pooled_fallback=args.pooled_fallback,
        open_hour=args.open_hour,
    )
    return not result.n_by_status or "ok" in result.n_by_status


@command(
    WAREHOUSE_OPTION,
    option("--first-run", required=True, type=instant),
    RUN_TIME_OPTION,
)
def backfill_drift(spark: SparkSession, args: Namespace) -> None:
    """Backfill drift results for the six-hourly runs from --first-run to --run-time."""
    if args.first_run > args.run_time:
        args.parser.error("--first-run is after --run-time")
    run_times = scheduled_run_times(args.first_run, args.run_time, FORECAST_INTERVAL)
    forecasting.backfill_drift(Warehouse(spark, args.warehouse), run_times)


@command(
    WAREHOUSE_OPTION,
    RUN_TIME_OPTION,
    option("--batch", required=True, help="Parquet file or folder of predictions"),
)
def save_batch(spark: SparkSession, args: Namespace) -> None:
    """Save externally generated predictions, replacing existing forecasts for the same hours."""
    batch_df = spark.read.schema(catalog.FORECAST_BATCH.schema).parquet(args.batch)
    forecasting.save_batch(Warehouse(spark, args.warehouse), batch_df, args.run_time)


@command(
    WAREHOUSE_OPTION,
    option("--archive", help="folder of the archive; without it nothing is exported"),
)
def export_models(spark: SparkSession, args: Namespace) -> None:
    """Export all trained models to an archive."""
    training.export_models(
        Warehouse(spark, args.warehouse).table(catalog.MODEL_RUNS).read(), args.archive
    )


@command(
    WAREHOUSE_OPTION,
    option(
        "--first-day", type=date.fromisoformat, help="leave earlier days as they are"
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Write the forecast service's responses as JSON documents."""
    publishing.publish_daily_forecasts(Warehouse(spark, args.warehouse), args.first_day)


@command(WAREHOUSE_OPTION, DAY_OPTION, METER_OPTION, OUTPUT_OPTION)
def answers(spark: SparkSession, args: Namespace) -> None:
    """Fetch the published forecast responses for one day."""
    _write_or_show(
        publishing.read_daily_forecasts(Warehouse(spark, args.warehouse), args.day),
        args,
    )


@command(
    WAREHOUSE_OPTION,
    DAY_OPTION,
    METER_OPTION,
    OUTPUT_OPTION,
    option("--figures", action="store_true", help="key figures only"),
)
def view(spark: SparkSession, args: Namespace) -> None:
    """Show the three-day dashboard view starting at --day."""
    start = midnight(args.day)
    forecasts_df = (
        Warehouse(spark, args.warehouse)
        .table(catalog.FORECASTS)
        .read(start, start + serving.VIEW_DAYS * DAY)
    )
    _write_or_show(
        (serving.view_figures if args.figures else serving.view_table)(
            forecasts_df, args.day
        ),
        args,
    )


def _report_validation_result(result: validation.FlowVerdict) -> bool:
    result.findings.groupBy("severity", "check_name").count().orderBy(
        "severity", "check_name"
    ).show()
    return result.passed


@command(
    WAREHOUSE_OPTION,
    option(
        "--folder",
        help="check the files in this folder tree instead of the warehouse's definitions",
    ),
    *DEFINITION_OPTIONS,
)
def validate_flows(spark: SparkSession, args: Namespace) -> bool:
    """Validate all sites' job definitions; fails if any site has an error."""
    files_df = (
        read_definition_files(spark, args.folder, args.syntax) if args.folder else None
    )
    rules = args.syntax, args.namespace, args.convention
    return _report_validation_result(
        validation.validate_flows(Warehouse(spark, args.warehouse), files_df, *rules)
    )


@command(
    WAREHOUSE_OPTION,
    option("--folder", required=True, help="folder tree of the definitions"),
    option(
        "--sql-folder", required=True, help="folder of the SQL files that they may read"
    ),
    option(
        "--key-file",
        required=True,
        help="JSON or YAML file whose kv_keys list the keys that they may use",
    ),
    *DEFINITION_OPTIONS,
)
def gate_release(spark: SparkSession, args: Namespace) -> bool:
    """Validate a release's definitions against its own SQL files and keys; fails if any site has an error."""
    release_paths = (args.folder, args.sql_folder, args.key_file)
    rules = (args.syntax, args.namespace, args.convention)
    return _report_validation_result(
        validation.gate_release(
            Warehouse(spark, args.warehouse), *release_paths, *rules
        )
    )


@command(
    option("name"),
    WAREHOUSE_OPTION,
    option("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE"),
    option(
        "--folder",
        help="folder of .sql files; by default those that ship with the library",
    ),
)
def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a stored query and save its result."""
    stored_query.run_stored_query(
        Warehouse(spark, args.warehouse), args.name, dict(args.set), args.folder
    )


@command(
    option("table", choices=VERSIONED_SPECS | APPENDED_SPECS, metavar="table"),
    WAREHOUSE_OPTION,
    METER_OPTION,
    OUTPUT_OPTION,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show a table's current rows, or export them as plain Parquet."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table in APPENDED_SPECS:
        _write_or_show(read_appended(warehouse, APPENDED_SPECS[args.table]), args)
    else:
        _write_or_show(warehouse.table(VERSIONED_SPECS[args.table]).read(), args)


@command(option("table", choices=VERSIONED_SPECS, metavar="table"), WAREHOUSE_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small appends and list its superseded paths."""
    table = Warehouse(spark, args.warehouse).table(VERSIONED_SPECS[args.table])
    merges.compact(table)
    print(*table.superseded_paths(), sep="\n")


@command(
    option("name", choices=named_queries(), metavar="name"),
    option(
        "--data",
        required=True,
        help="a snapshot; for queries that only read, also a warehouse",
    ),
    option("--run-time", type=instant),
    option("--day", type=date.fromisoformat),
    OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_fn = named_queries()[args.name]
    time_kwargs = {
        name: value for name in ("run_time", "day") if (value := getattr(args, name))
    }
    if unsupported := time_kwargs.keys() - signature(query_fn).parameters.keys():
        args.parser.error(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _write_or_show(query_fn(spark, args.data, **time_kwargs), args)


@command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, parser=subparser)
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return 1 if args.run(spark, args) is False else 0
    except (
        FileNotFoundError,
        merges.ContractError,
        ReleaseError,
        UnknownName,
    ) as error:
        log.error("%s", error)
        return 1
