"""Transform positional raw rows into named, typed and classified invoice lines.

All transformations are row-level, so Spark can prune the fields that a report does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from parcel_ledger import layout
from parcel_ledger.errors import UnreadableValueError
from parcel_ledger.functions.charges import charge_type, line_type
from parcel_ledger.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    trim_to_null,
)
from parcel_ledger.schemas import LINEAGE_COLUMNS

UNREADABLE = "UNREADABLE"
MISSING = "MISSING"

# Repartition into several tasks per core so that a straggler does not delay the job.
_TASKS_PER_CORE = 8
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000
# Adjacent rows are similar, so shuffling them in runs of eight improves compression.
_RUN_BITS = 3

# The columns of the curated table, in their published order.
CURATED_COLUMNS = (
    *LINEAGE_COLUMNS,
    "invoice_number",
    "account_number",
    "tracking_number",
    "line_type",
    *layout.REFERENCE_FIELDS,
    *layout.DATE_FIELDS,
    "zone",
    "charge_category_code",
    "charge_category_detail_code",
    "charge_description_code",
    "charge_description",
    "charge_classification_code",
    "package_quantity",
    "entered_weight",
    "entered_weight_unit_of_measure",
    "billed_weight",
    "billed_weight_unit_of_measure",
    "invoice_currency_code",
    "transaction_currency_code",
    "invoice_amount",
    "incentive_amount",
    "net_amount",
    "is_credit",
    "charge_type",
)


# Building a Column takes many JVM calls, so cache the expressions that every job uses.
@cache
def _extract_field(position: int) -> Column:
    return trim_to_null(get("raw_values", position))


@cache
def _parse_field(name: str) -> Column:
    if name in layout.DATE_FIELDS:
        return parse_date(col(name))
    parser = parse_integer if name in layout.INTEGER_FIELDS else parse_decimal
    return parser(col(name))


def _isolate_codegen(expr: Column) -> Column:
    """Return an equivalent expression that compiles to its own method, for wide projections.

    Spark inlines a projection into one Java method, and the JVM does not JIT-compile methods over
    8 KB. Subexpression elimination moves a repeated expression to its own method and runs it once.
    """
    return greatest(expr, expr)


@cache
def _is_unparseable(name: str) -> Column:
    return col(name).isNull() != _isolate_codegen(_parse_field(name)).isNull()


def _count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, [condition.cast("int") for condition in conditions])


def _classification_columns() -> dict[str, Column]:
    is_credit = col("net_amount") < 0
    return {
        "line_type": line_type(),
        "is_credit": is_credit,
        "charge_type": charge_type(),
    }


def with_raw_values_length(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with the length of ``raw_values`` added as ``raw_values_len``."""
    values_length = size("raw_values").alias("raw_values_len")
    return raw_df.select(
        *LINEAGE_COLUMNS[:-1], "raw_values", values_length, "ingested_at"
    )


def repartition_by_row_count(raw_df: DataFrame) -> DataFrame:
    """Repartition raw rows evenly before writing all their cells. Triggers an eager count.

    Spark sizes partitions by bytes on disk, where a few megabytes hold tens of millions of cells,
    and cannot split a row group. Interleaving loads also speeds up the write: Parquet compares
    every id with its page's min/max statistics, which is slowest when they are equal.
    The shuffle is not worth its cost if the cells are only aggregated.
    """
    row_count = raw_df.count()
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        _TASKS_PER_CORE, ceil(row_count / _MAX_ROWS_PER_TASK / num_cores)
    )
    num_partitions = min(tasks_per_core * num_cores, row_count // _MIN_ROWS_PER_TASK)
    if num_partitions < 2:
        return raw_df
    return raw_df.repartition(num_partitions, shiftright("bronze_row_id", _RUN_BITS))


def invoice_cells(raw_df: DataFrame) -> DataFrame:
    """Explode raw rows to one row per cell, including empty ones, with a 1-based ``col_index``."""
    return raw_df.select(
        *LINEAGE_COLUMNS, posexplode("raw_values").alias("position", "text")
    ).select(
        *LINEAGE_COLUMNS,
        (col("position") + 1).alias("col_index"),
        trim_to_null(col("text")).alias("cell_value"),
    )


def build_wide_lines(
    raw_df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the lineage columns and one trimmed string column per export position."""
    names = column_names or layout.COLUMN_NAMES
    return raw_df.select(
        *LINEAGE_COLUMNS, *map(_extract_field, range(len(names)))
    ).toDF(*LINEAGE_COLUMNS, *names)


def extract_named_fields(raw_df: DataFrame) -> DataFrame:
    """Add each field mapped in the layout to the raw rows as a trimmed string column."""
    return raw_df.withColumns(
        {name: _extract_field(pos) for name, pos in layout.FIELD_POSITIONS.items()}
    )


def extract_fields_from_wide(wide_df: DataFrame) -> DataFrame:
    """Select the mapped fields from a wide table by position, ignoring its header names."""
    data_columns = wide_df.columns[len(LINEAGE_COLUMNS) :]
    fields = [
        col(data_columns[pos]).alias(name)
        for name, pos in layout.FIELD_POSITIONS.items()
    ]
    return wide_df.select(*LINEAGE_COLUMNS, *fields)


def parse_and_classify_lines(fields_df: DataFrame) -> DataFrame:
    """Parse date and numeric fields and classify each line. Unparseable values become null."""
    parsed_columns = {name: _parse_field(name) for name in layout.TYPED_FIELDS}
    return fields_df.withColumns(parsed_columns).withColumns(_classification_columns())


def _curate(fields_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the curated columns plus ``extra_columns``, evaluated on the unparsed strings."""
    parsed_columns = {
        name: _isolate_codegen(_parse_field(name)) for name in layout.TYPED_FIELDS
    }
    classifications = {
        name: _isolate_codegen(expr) for name, expr in _classification_columns().items()
    }
    lines = fields_df.withColumns(parsed_columns | extra_columns).withColumns(
        classifications
    )
    return lines.select(*CURATED_COLUMNS, *extra_columns)


def curated_lines(fields_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``parse_and_classify_lines`` output in the published schema, for writing in full.

    With ``strict``, an unparseable value raises ``UnreadableValueError``.
    """
    if strict:
        require_parseable(fields_df)
    return _curate(fields_df)


def curate_with_parse_error_count(fields_df: DataFrame) -> DataFrame:
    """Return ``curated_lines`` with a per-line count of unparseable dates and numbers."""
    return _curate(
        fields_df,
        unreadable_count=_count_true(map(_is_unparseable, layout.TYPED_FIELDS)),
    )


def parse_fields(
    fields_df: DataFrame, field_names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse the given date or numeric fields and count each line's non-null unparseable values."""
    if strict:
        require_parseable(fields_df, field_names)
    parsed_columns = [_parse_field(name).alias(name) for name in field_names]
    error_count = _count_true(map(_is_unparseable, field_names))
    return fields_df.select(
        "bronze_row_id", *parsed_columns, error_count.alias("unreadable_count")
    )


def _build_error_conditions(
    typed_fields: Sequence[str], required_fields: Sequence[str] = ()
) -> dict[tuple[str, str], Column]:
    """Map each (column name, error type) pair to the condition that detects it."""
    parse_errors = {(name, UNREADABLE): _is_unparseable(name) for name in typed_fields}
    return parse_errors | {
        (name, MISSING): col(name).isNull() for name in required_fields
    }


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    Pushdown would copy every parsing expression into the filter, and planning would take minutes.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )


def _find_invalid_lines(
    fields_df: DataFrame, error_conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return lines that match any error condition, with their errors listed in ``faults``."""
    error_structs = [
        when(
            condition,
            struct(
                lit(name).alias("column_name"),
                lit(error_type).alias("problem"),
                col(name).alias("raw_text"),
            ),
        )
        for (name, error_type), condition in error_conditions.items()
    ]
    checked_df = fields_df.withColumn(
        "fault_count", _count_true(error_conditions.values())
    )
    invalid_df = _filter_without_pushdown(checked_df, col("fault_count") > 0)
    return invalid_df.withColumn("faults", array_compact(array(*error_structs)))


def require_parseable(
    fields_df: DataFrame, field_names: Sequence[str] = layout.TYPED_FIELDS
) -> None:
    """Raise ``UnreadableValueError`` if any of the given fields is non-null but unparseable.

    The check runs eagerly, so a strict job fails before overwriting any output.
    """
    if (
        invalid_row := _find_invalid_lines(
            fields_df, _build_error_conditions(field_names)
        )
        .select("bronze_row_id", "faults")
        .first()
    ):
        name, _, raw_text = invalid_row.faults[0]
        raise UnreadableValueError(
            f"{name} of raw row {invalid_row.bronze_row_id} cannot be read: {raw_text!r}"
        )


def get_rejected_lines(fields_df: DataFrame) -> DataFrame:
    """Return the lineage, raw values and ``faults`` of each line that fails validation.

    A line fails if a date or number is UNREADABLE, or a required field is MISSING.
    """
    error_conditions = _build_error_conditions(
        layout.TYPED_FIELDS, layout.REQUIRED_FIELDS
    )
    return _find_invalid_lines(fields_df, error_conditions).select(
        *LINEAGE_COLUMNS, "raw_values", "faults"
    )


def get_accepted_lines(fields_df: DataFrame) -> DataFrame:
    """Return the curated lines that pass validation, the complement of ``get_rejected_lines``."""
    error_conditions = _build_error_conditions(
        layout.TYPED_FIELDS, layout.REQUIRED_FIELDS
    )
    checked_df = _curate(fields_df, fault_count=_count_true(error_conditions.values()))
    return _filter_without_pushdown(checked_df, col("fault_count") == 0).drop(
        "fault_count"
    )
