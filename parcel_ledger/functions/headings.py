"""Column expressions that parse a CSV header into unique column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"?'
# \G anchors each match to the previous one, so matching stops at the first unquoted line break.
_NEXT_FIELD = rf"\G,((?:{_QUOTED})?+[^,\r\n]*+)"


def split_first_record(csv_text: Column) -> Column:
    """Split the first CSV record into fields, preserving quotes. An empty line has no fields."""
    text = regexp_replace(csv_text, "\\A\ufeff", "")
    fields = regexp_extract_all(concat(lit(","), text), lit(_NEXT_FIELD), 1)
    return when(text.rlike(r"\A[^\r\n]"), fields).otherwise(array())


def identifier(field: Column) -> Column:
    """Normalize a CSV field to a lowercase ASCII column name: ``PO # 1`` becomes ``po_1``."""
    unquoted = regexp_replace(field, rf"\A{_QUOTED}", "$1")
    name = array_join(regexp_extract_all(lower(unquoted), lit("[a-z0-9]+"), 0), "_")
    return when(name == "", "col").otherwise(regexp_replace(name, r"\A(?=\d)", "col_"))


def deduplicate_names(names: Column, reserved: Sequence[str]) -> Column:
    """Resolve name collisions left to right with the first unused suffix (``_2``, ``_3``, ...)."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(2), size(used_names) + 1), lambda n: concat_ws("_", name, n)
        )
        suffixed_name = when(
            array_contains(used_names, name), array_except(candidates, used_names)[0]
        )
        return array_append(used_names, suffixed_name.otherwise(name))

    unique_names = aggregate(
        names, lit(list(reserved)).cast("array<string>"), append_unique_name
    )
    return F.slice(unique_names, len(reserved) + 1, size(names))
