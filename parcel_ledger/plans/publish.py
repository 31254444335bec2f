"""Rebuild the published tables from the raw store, optionally gated by data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from parcel_ledger.errors import UnreadableValueError
from parcel_ledger.functions.measures import TOTAL_TYPE
from parcel_ledger.operators.checks import Tables, count_failures
from parcel_ledger.operators.combine import union_all, anti_join
from parcel_ledger.operators.editions import (
    invoice_editions,
    filter_current_edition_lines,
)
from parcel_ledger.operators.headers import collect_column_names
from parcel_ledger.operators.lines import (
    get_accepted_lines,
    curated_lines,
    curate_with_parse_error_count,
    extract_fields_from_wide,
    extract_named_fields,
    get_rejected_lines,
    require_parseable,
    build_wide_lines,
)
from parcel_ledger.operators.profiling import summarize_wide_columns
from parcel_ledger.plans.models import (
    CURATED_TABLE,
    STAGED_ROWS,
    WIDE_TABLE,
    Model,
    all_models,
    read_raw_tables,
    read_visible_fields,
    visible_rows,
)
from parcel_ledger.plans.quality import get_checks_for_tables
from parcel_ledger.sources.header_files import read_header_file
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.scratch import staged
from parcel_ledger.sources.warehouse import AUDIT, SILVER, Warehouse
from parcel_ledger.workers import run_concurrently

PASS = "PASS"
FAIL = "FAIL"
ERROR = "ERROR"
SKIPPED = "SKIPPED"

# Temp views that expose the raw layer to Spark SQL, mapped to their source tables.
STAGING_VIEWS = {
    "staged_files": "file_registry",
    "staged_loads": "load_event",
    "staged_rows": STAGED_ROWS,
    "invoice_cells": "invoice_cells",
}


def register_staging_views(raw: Tables) -> None:
    """Register tables from ``read_raw_tables`` as the temp views in ``STAGING_VIEWS``."""
    for view, table in STAGING_VIEWS.items():
        raw[table].createOrReplaceTempView(view)


def register_published_views(warehouse: Warehouse) -> None:
    """Register each published line table and report as a temp view with the same name."""
    for model in all_models():
        if warehouse.has(model.layer, model.name):
            warehouse.read(model.layer, model.name).createOrReplaceTempView(model.name)


def _publish_downstream(
    name: str,
    table: DataFrame,
    models: Sequence[Model],
    publish: Callable[[Model, DataFrame], DataFrame | None],
) -> dict[str, DataFrame]:
    """Recursively publish a table's downstream models, running siblings concurrently.

    If ``publish`` returns None for a model, its downstream models are skipped.
    """

    def publish_branch(model: Model) -> dict[str, DataFrame]:
        published = publish(model, table)
        if published is None:
            return {}
        return {model.name: published} | _publish_downstream(
            model.name, published, models, publish
        )

    tasks = [partial(publish_branch, model) for model in models if model.source == name]
    branch_results = run_concurrently(table.sparkSession, tasks)
    return {name: table for tables in branch_results for name, table in tables.items()}


def publish_layers(
    store: RawStore,
    warehouse: Warehouse,
    column_names: Sequence[str] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Register the staging views, then overwrite and return all line tables and reports.

    Each table is built from the persisted copy of its source, so the raw arrays are decoded once
    and each report scans only the columns it needs. No data quality checks are run.
    """
    raw = read_raw_tables(store)
    register_staging_views(raw)

    def publish(model: Model, source: DataFrame) -> DataFrame:
        return warehouse.replace(model.layer, model.name, model.build(source))

    return _publish_downstream(
        STAGED_ROWS, raw[STAGED_ROWS], all_models(column_names, strict), publish
    )


def summarize_tables(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published table's row count and the sum of its main amount column."""
    return union_all(
        published[model.name].agg(
            lit(model.layer).alias("layer"),
            lit(model.name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(model.main_amount or lit(None))
            .cast(TOTAL_TYPE)
            .alias("amount_total"),
        )
        for model in all_models()
    )


def apply_header_layout(
    store: RawStore, warehouse: Warehouse, header_path: str
) -> DataFrame:
    """Publish the wide table with column names from a header file and return a column profile.

    Use the profile to verify that the header matches the data.
    """
    column_names = collect_column_names(read_header_file(store.spark, header_path))
    wide_lines = build_wide_lines(visible_rows(store), column_names)
    return summarize_wide_columns(warehouse.replace(SILVER, WIDE_TABLE, wide_lines))


def set_aside_bad_lines(store: RawStore, warehouse: Warehouse) -> DataFrame:
    """Publish invalid lines to ``quarantined_lines``, with their raw values for repair."""
    rejected = get_rejected_lines(extract_named_fields(visible_rows(store)))
    return warehouse.replace(AUDIT, "quarantined_lines", rejected)


def quarantine_bad_lines(store: RawStore, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid lines, publish valid ones as curated, and return one row per error."""
    _, quarantined = run_concurrently(
        store.spark,
        [
            partial(
                warehouse.replace,
                SILVER,
                CURATED_TABLE,
                get_accepted_lines(read_visible_fields(store)),
            ),
            partial(set_aside_bad_lines, store, warehouse),
        ],
    )
    return quarantined.select(
        "bronze_row_id", inline("faults"), "file_id", "load_event_id", "row_number"
    )


def restate_invoices(store: RawStore, warehouse: Warehouse) -> DataFrame:
    """Publish ``restated_invoice_lines``, with each invoice in its latest edition only.

    Returns all editions with what they changed. The raw store keeps every one of them.
    """
    with staged(curated_lines(read_visible_fields(store))) as lines:
        editions = invoice_editions(lines, store.loads())
        warehouse.replace(
            SILVER,
            "restated_invoice_lines",
            filter_current_edition_lines(lines, editions),
        )
    return editions


@dataclass(frozen=True)
class ModelResult:
    """A model's build status and the row count of its currently published table, if any."""

    model: str
    status: str
    reason: str | None
    published_rows: int | None


@dataclass(frozen=True)
class BuildResult:
    """The result of ``build_with_checks``."""

    models: list[ModelResult]

    @property
    def succeeded(self) -> bool:
        """Whether every model was published."""
        return all(result.status == PASS for result in self.models)


def _describe_failed_checks(tables: Tables, *table_names: str) -> str:
    """Run the named tables' declared checks and return a failure summary (empty if all pass)."""
    checks = get_checks_for_tables(*table_names)
    results = count_failures(checks, tables).collect() if checks else []
    return "; ".join(
        f"{r.table_name}.{r.column_names} fails {r.check_name} ({r.failures})"
        for r in results
        if r.failures
    )


@contextmanager
def _stage_model(model: Model, source: DataFrame) -> Iterator[DataFrame]:
    """Yield a model's output for validation and publishing, parsing and shuffling only once."""
    if model.name == CURATED_TABLE:
        fields = extract_fields_from_wide(source)
        with staged(curate_with_parse_error_count(fields)) as lines:
            if (
                invalid_line := lines.filter("unreadable_count > 0")
                .select("bronze_row_id")
                .first()
            ):
                require_parseable(
                    fields.filter(col("bronze_row_id").eqNullSafe(invalid_line[0]))
                )
            yield lines.drop("unreadable_count")
    elif model.name == WIDE_TABLE or not get_checks_for_tables(model.name):
        # The wide table needs no staging because its checks read only the lineage columns.
        yield model.build(source)
    else:
        with staged(model.build(source)) as report:
            yield report


def build_with_checks(
    store: RawStore,
    warehouse: Warehouse,
    column_names: Sequence[str] | None = None,
    without: DataFrame | None = None,
) -> BuildResult:
    """Validate each model before publishing, so bad input leaves the last good tables in place.

    A model's status is ERROR if a date or number cannot be parsed and FAIL if a check fails. In
    both cases it is not published, and its downstream models are SKIPPED. To exclude known bad
    lines, pass the quarantine table, or any DataFrame with their ``bronze_row_id``, as ``without``.
    """
    models = all_models(column_names)
    outcomes: dict[str, tuple[str, str | None]] = {}

    def validate_and_publish(model: Model, source: DataFrame) -> DataFrame | None:
        try:
            with _stage_model(model, source) as candidate:
                failures = _describe_failed_checks({model.name: candidate}, model.name)
                outcomes[model.name] = (FAIL, failures) if failures else (PASS, None)
                return (
                    None
                    if failures
                    else warehouse.replace(model.layer, model.name, candidate)
                )
        except UnreadableValueError as error:
            outcomes[model.name] = (ERROR, str(error))
            return None

    raw = read_raw_tables(store)
    if without is not None:
        raw[STAGED_ROWS] = anti_join(raw[STAGED_ROWS], without, "bronze_row_id")
    raw_failures = _describe_failed_checks(
        raw, "file_registry", "load_event", STAGED_ROWS
    )
    if not raw_failures:
        _publish_downstream(STAGED_ROWS, raw[STAGED_ROWS], models, validate_and_publish)

    def get_result(model: Model) -> ModelResult:
        skipped_outcome = (SKIPPED, raw_failures or f"{model.source} was not published")
        table_id = (model.layer, model.name)
        row_count = (
            warehouse.read(*table_id).count() if warehouse.has(*table_id) else None
        )
        return ModelResult(
            model.name, *outcomes.get(model.name, skipped_outcome), row_count
        )

    return BuildResult(
        run_concurrently(store.spark, [partial(get_result, model) for model in models])
    )
