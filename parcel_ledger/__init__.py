"""Parcel-invoice analytics on Spark: from spreadsheet exports to audited spend reports."""

__version__ = "0.1.0"
