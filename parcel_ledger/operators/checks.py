"""Data quality checks. Each can list or count its violations, and passes if there are none.

A check references its table by name and is evaluated against a mapping of names to DataFrames.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from parcel_ledger.functions.measures import zero_if_null, sum_where
from parcel_ledger.operators.combine import union_all

Tables = Mapping[str, DataFrame]

# Optional weight column: the number of source rows that each row represents.
ROW_WEIGHT_COLUMN = "stands_for"


def _row_weight(df: DataFrame) -> Column:
    return col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else lit(1)


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on ``column`` of ``table``."""

    name: ClassVar[str]
    table: str
    column: str

    def subjects(self, tables: Tables) -> DataFrame:
        """Return the records to validate: the table's rows, unless a subclass aggregates them."""
        return tables[self.table]

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for records that fail the check."""

    def violations(self, tables: Tables) -> DataFrame:
        """Return the records that fail the check."""
        return self.subjects(tables).filter(self.is_broken())


class RowCheck(Check):
    """A check evaluated independently on each row."""


class NotNull(RowCheck):
    """Check that the column is not null."""

    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AtLeast(RowCheck):
    """Check that the column is at least ``minimum``. Nulls pass."""

    name = "range"
    minimum: int

    def is_broken(self) -> Column:
        return col(self.column) < self.minimum


class ValueCheck(Check):
    """A check on distinct values. Rows are pre-aggregated by value, so hot keys cause no skew."""

    def subjects(self, tables: Tables, *extra_aggs: Column) -> DataFrame:
        """Group by value, computing ``occurrences`` and any ``extra_aggs``."""
        grouped = tables[self.table].groupBy(*self.column.split(","))
        return grouped.agg(
            F.sum(_row_weight(tables[self.table])).alias("occurrences"), *extra_aggs
        )

    def failures(self) -> Column:
        """Return an aggregate expression that counts failures across all values."""
        return count_if(self.is_broken())


class Unique(ValueCheck):
    """Check that the column has no duplicate values. Nulls pass."""

    name = "unique"

    def is_broken(self) -> Column:
        return col(self.column).isNotNull() & (col("occurrences") > 1)


class UniqueCombination(ValueCheck):
    """Check that the comma-separated columns form a unique composite key. Nulls compare equal."""

    name = "unique_combination"

    def is_broken(self) -> Column:
        return col("occurrences") > 1


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that the column contains only the given ``values``. Nulls pass."""

    name = "accepted_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity against the same column in ``parent``.

    Nulls pass. Each orphan row counts as a failure.
    """

    name = "relationships"
    parent: str

    def subjects(self, tables: Tables, *extra_aggs: Column) -> DataFrame:
        parent_keys = (
            tables[self.parent].select(col(self.column).alias("parent_key")).distinct()
        )
        value_counts = super().subjects(tables, *extra_aggs)
        return value_counts.join(
            parent_keys, col(self.column) == col("parent_key"), "left"
        )

    def is_broken(self) -> Column:
        return col(self.column).isNotNull() & col("parent_key").isNull()

    def failures(self) -> Column:
        return sum_where(self.is_broken(), "occurrences")


def _group_by_table(checks: Iterable[RowCheck]) -> dict[str, list[RowCheck]]:
    grouped: dict[str, list[RowCheck]] = {}
    for check in checks:
        grouped.setdefault(check.table, []).append(check)
    return grouped


def _aggregate_check_results(
    df: DataFrame, count_exprs: Mapping[Check, Column]
) -> DataFrame:
    """Aggregate ``df`` into one row with parallel arrays of check labels and failure counts."""
    labels = lit([[check.table, check.name, check.column] for check in count_exprs])
    return df.agg(labels.alias("labels"), array(*count_exprs.values()).alias("counts"))


def count_failures(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one ``(table_name, check_name, column_names, failures)`` row per check.

    A table's row checks share a scan with its first value check. A DataFrame registered under
    several names is checked only once, and all checks are combined into a single query.
    """
    row_checks: dict[DataFrame, dict[Check, Column]] = defaultdict(dict)
    value_checks: dict[tuple[DataFrame, Check], list[ValueCheck]] = defaultdict(list)
    for check in checks:
        df = tables[check.table]
        if isinstance(check, ValueCheck):
            value_checks[df, replace(check, table="")].append(check)
        else:
            row_checks[df][check] = sum_where(check.is_broken(), _row_weight(df))

    summaries = []
    for (df, _), equivalent_checks in value_checks.items():
        row_exprs = row_checks.pop(df, {})
        aggs = [expr.alias(f"broken_{i}") for i, expr in enumerate(row_exprs.values())]
        row_failures = {
            row_check: zero_if_null(F.sum(f"broken_{i}"))
            for i, row_check in enumerate(row_exprs)
        }
        value_failures = {check: check.failures() for check in equivalent_checks}
        summaries.append(
            _aggregate_check_results(
                equivalent_checks[0].subjects(tables, *aggs),
                value_failures | row_failures,
            )
        )
    summaries += [_aggregate_check_results(df, aggs) for df, aggs in row_checks.items()]

    results = union_all(summaries).select(inline(arrays_zip("labels", "counts")))
    return results.select(*[col("labels")[i] for i in range(3)], "counts").toDF(
        "table_name", "check_name", "column_names", "failures"
    )


def offending_values(checks: Iterable[ValueCheck], tables: Tables) -> DataFrame:
    """Union the violations of single-column value checks.

    Returns ``(table_name, column_name, value, occurrences)``, with ``value`` cast to string.
    """
    return union_all(
        check.violations(tables).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("value"),
            "occurrences",
        )
        for check in checks
    )


def offending_rows(
    checks: Iterable[RowCheck], tables: Tables, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, scanning each table once.

    The output has ``table_name``, ``column_name``, ``value`` cast to string, and ``keep_cols``.
    """

    def build_violation(check: RowCheck) -> Column:
        value = col(check.column).cast("string").alias("value")
        return when(
            check.is_broken(), struct(lit(check.column).alias("column_name"), value)
        )

    return union_all(
        tables[table_name].select(
            lit(table_name).alias("table_name"),
            inline(array_compact(array(*map(build_violation, table_checks)))),
            *keep_cols,
        )
        for table_name, table_checks in _group_by_table(checks).items()
    )
