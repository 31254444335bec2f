"""Operators that prepare a text corpus for training a language model.

They extract, filter, deduplicate, redact, mix, format and pack text. Nothing else in the library
depends on this package. Unless documented otherwise, an operator reads the columns ``doc_id`` (an
integer) and ``text``, treats null text as empty, and returns an empty DataFrame for empty input.
Operators that preserve input columns overwrite any that share a name with an output column; no
other column names are reserved.
"""

from parcel_ledger.workers import register_modules_by_value

register_modules_by_value(__name__)
