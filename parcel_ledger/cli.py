"""Command-line interface. Commands exit with 1 on data failures and 2 on invalid input."""

from __future__ import annotations

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from parcel_ledger import queries
from parcel_ledger.errors import LedgerError, MissingInputError
from parcel_ledger.operators.headers import collect_column_names
from parcel_ledger.operators.report_order import sort_report
from parcel_ledger.plans import full_run, ingest, publish, quality, refresh
from parcel_ledger.plans.models import all_models, read_raw_tables
from parcel_ledger.schemas import FAILED, INVOICE_ROW_SCHEMA
from parcel_ledger.session import build_session
from parcel_ledger.sources.header_files import read_header_file
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import table_path
from parcel_ledger.sources.warehouse import Warehouse
from parcel_ledger.streaming import lines as streams
from parcel_ledger.streaming.ingest import ingest_new_files
from parcel_ledger.streaming.runner import read_stream

_LAYERS = {model.name: model.layer for model in all_models()}
_REFRESHABLE_TABLES = {
    "weekly_spend": refresh.WeeklySpendTable,
    "shipment_cost": refresh.ShipmentCostTable,
}
_STREAMS = {
    "curated_invoice_lines": streams.stream_curated_lines,
    "weekly_spend": streams.stream_weekly_spend,
    "shipment_cost": streams.stream_shipment_cost,
    "duplicate_charges": streams.stream_duplicate_charges,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``parcel_ledger.queries``, keyed by name."""
    module_names = [
        m.name for m in pkgutil.iter_modules(queries.__path__) if m.name != "inputs"
    ]
    modules = [
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_column_names(spark: SparkSession, args: Namespace) -> list[str] | None:
    return (
        collect_column_names(read_header_file(spark, args.header))
        if args.header
        else None
    )


def _report_ingest(store: RawStore, results: DataFrame) -> bool:
    """Print totals by outcome and list the failed files. Return True if no file failed."""
    totals = [count("*").alias("files"), F.sum("rows_inserted").alias("rows_inserted")]
    results.groupBy("run_id", "outcome").agg(*totals).orderBy("outcome").show(
        truncate=False
    )
    failed_files = results.filter(col("outcome") == FAILED)
    for file in failed_files.orderBy("path").toLocalIterator():
        print(f"FAILED {file.path}: {file.error_message}")
    print(f"The result for each file is in {table_path(store.root, 'ingest_result')}")
    return failed_files.isEmpty()


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load a folder of workbooks, or one file, into the raw store."""
    store = RawStore(spark, args.store)
    options = ingest.IngestOptions(archive=args.archive)
    return _report_ingest(store, ingest.ingest_invoices(store, args.path, options))


def _ingest_new(spark: SparkSession, args: Namespace) -> bool:
    """Load only the workbooks that have arrived in a folder since the last run."""
    store = RawStore(spark, args.store)
    options = ingest.IngestOptions(archive=args.archive)
    return _report_ingest(
        store, ingest_new_files(store, args.path, args.checkpoint, options)
    )


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the line tables and reports from the raw store, without checks."""
    store = RawStore.open(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    published = publish.publish_layers(
        store, warehouse, _read_column_names(spark, args), args.strict
    )
    publish.summarize_tables(published).show(truncate=False)
    return True


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the line tables and reports, publishing only those that pass their checks."""
    store = RawStore.open(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    quarantined = (
        publish.set_aside_bad_lines(store, warehouse) if args.quarantine else None
    )
    build = publish.build_with_checks(
        store, warehouse, _read_column_names(spark, args), quarantined
    )
    for result in build.models:
        print(f"{result.status:8}{result.model:24}{result.reason or ''}".rstrip())
    return build.succeeded


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Ingest, publish and check. A file that fails is an error; a check that fails only warns."""
    store = RawStore(spark, args.store)
    tables = full_run.run_full_pipeline(
        args.path,
        store,
        Warehouse(spark, args.warehouse),
        _read_column_names(spark, args),
        ingest.IngestOptions(archive=args.archive),
    )
    publish.summarize_tables(tables).show(truncate=False)
    return _report_ingest(store, tables["ingest_result"])


def _check(spark: SparkSession, args: Namespace) -> bool:
    """List the declared checks and raw-table constraints that the store fails."""
    store = RawStore.open(spark, args.store)
    results = quality.quality_report(store).union(quality.raw_constraint_report(store))
    failed_checks = sorted(results.filter("failures > 0").distinct().collect())
    for check in failed_checks:
        print(
            f"{check.table_name}.{check.column_names} fails {check.check_name}: {check.failures}"
        )
    print(f"{len(failed_checks)} checks failed.")
    return not failed_checks


def _follow(spark: SparkSession, args: Namespace) -> bool:
    """Bring one table up to date with the raw rows that were added since the last run."""
    store = RawStore.open(spark, args.store)
    raw_stream = read_stream(
        spark, table_path(store.root, "invoice_row"), INVOICE_ROW_SCHEMA
    )
    table = _STREAMS[args.table](raw_stream, store.loads(), args.output)
    print(f"{args.table} has {table.count()} rows.")
    return True


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Merge the rows that have become visible since the last run into one report."""
    table = _REFRESHABLE_TABLES[args.table](spark, args.output)
    report = refresh.merge_new_loads(RawStore.open(spark, args.store), table)
    print(f"{args.table} has {report.count()} rows.")
    return True


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Merge the store's load history, and list the folders that can then be deleted."""
    for folder in RawStore.open(spark, args.store).compact():
        print(folder)
    return True


def _show(spark: SparkSession, args: Namespace) -> bool:
    """Print the top of a published table in its reading order."""
    warehouse = Warehouse(spark, args.warehouse)
    layer = _LAYERS[args.table]
    if not warehouse.has(layer, args.table):
        raise MissingInputError(f"{args.table} is not published in {args.warehouse}")
    sort_report(args.table, warehouse.read(layer, args.table)).show(
        args.rows, truncate=False
    )
    return True


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a ready-made query on the raw store, and print its top or write all of it."""
    result = find_queries()[args.name](spark, args.store)
    if args.output:
        result.write.parquet(args.output)
    else:
        sort_report(args.name, result).show(args.rows, truncate=False)
    return True


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a SQL statement over the published tables, the staging views and the ingest log."""
    store = RawStore.open(spark, args.store)
    store.ingest_results().createOrReplaceTempView("ingest_results")
    publish.register_staging_views(read_raw_tables(store))
    publish.register_published_views(Warehouse(spark, args.warehouse))
    # ``main`` already reports invalid SQL; PySpark would log it again with a stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    spark.sql(args.statement).show(args.rows, truncate=False)
    return True


_ARGUMENTS = {
    "path": {"help": "the drop folder"},
    "--store": {"required": True, "help": "folder of the raw store"},
    "--warehouse": {"required": True, "help": "folder of the published tables"},
    "--checkpoint": {
        "required": True,
        "help": "folder that remembers the files already seen",
    },
    "--output": {"required": True, "help": "folder of the table and its progress"},
    "--archive": {"metavar": "FOLDER", "help": "move loaded files to FOLDER/YYYY-MM"},
    "--header": {
        "metavar": "CSV",
        "help": "name the wide table's columns by this file",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on an unreadable date or number",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad lines aside and build the rest",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "parcel_ledger", description="Parcel-invoice analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command("ingest", _ingest, "path", "--store", "--archive")
    add_command(
        "ingest-new", _ingest_new, "path", "--store", "--checkpoint", "--archive"
    )
    add_command("publish", _publish, "--store", "--warehouse", "--header", "--strict")
    add_command("build", _build, "--store", "--warehouse", "--header", "--quarantine")
    add_command("run", _run, "path", "--store", "--warehouse", "--header", "--archive")
    add_command("check", _check, "--store")
    add_command("compact", _compact, "--store")
    add_command("refresh", _refresh, "--store", "--output").add_argument(
        "table", choices=_REFRESHABLE_TABLES
    )
    add_command("follow", _follow, "--store", "--output").add_argument(
        "table", choices=_STREAMS
    )
    add_command("sql", _sql, "--store", "--warehouse", "--rows").add_argument(
        "statement"
    )
    add_command("show", _show, "--warehouse", "--rows").add_argument(
        "table", choices=_LAYERS
    )
    query_parser = add_command("query", _query, "--store", "--rows")
    query_parser.add_argument(
        "name", choices=sorted(find_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return (
            0
            if args.action(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except (LedgerError, AnalysisException) as error:
        # Spark appends the whole query plan after the first line.
        print(f"error: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 2
