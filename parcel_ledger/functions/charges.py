"""Rule-based classification of invoice lines by line type and charge type."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

SHIPMENT_LINE, NON_SHIPMENT_LINE = LINE_TYPES = ("shipment_line", "non_shipment_line")

# Carrier codes for each charge type. A rule matches if each of its columns equals one of the
# listed codes. The first matching rule takes precedence.
CHARGE_RULES = {
    "BASE": {
        "charge_category_code": "SHP",
        "charge_category_detail_code": "MAN WWS",
        "charge_description_code": "1 2 3 12",
    },
    "FUEL": {"charge_description_code": "FSC"},
    "ACCESSORIAL": {
        "charge_description_code": "RES HRS RDR RDC LDR LDC DSR SUI CSG CAR PFC PFR"
    },
    "ADJUSTMENT": {"charge_category_code": "ADJ"},
    "RETURN": {"charge_category_code": "RTN"},
}
UNCLASSIFIED = "OTHER"
CHARGE_TYPES = (*CHARGE_RULES, UNCLASSIFIED)

# Surcharge codes that indicate a residential delivery.
RESIDENTIAL_CODES = ("RES", "HRS")

# Composite key for detecting duplicate charges among tracked lines, using null-safe equality.
CHARGE_KEY = (
    "invoice_number",
    "account_number",
    "tracking_number",
    "transaction_date",
    "charge_description_code",
    "charge_description",
    "net_amount",
)


@cache
def charge_type() -> Column:
    """Return the line's charge type by exact code match against ``CHARGE_RULES``; never null."""
    matches = [
        when(
            reduce(
                and_,
                (col(column).isin(codes.split()) for column, codes in rule.items()),
            ),
            name,
        )
        for name, rule in CHARGE_RULES.items()
    ]
    return coalesce(*matches, lit(UNCLASSIFIED))


def is_tracked() -> Column:
    """Return whether the line has a tracking number and so belongs to a shipment."""
    return col("tracking_number").isNotNull()


def is_accessorial() -> Column:
    """Return whether a classified line is an accessorial surcharge."""
    return col("charge_type") == "ACCESSORIAL"


def line_type() -> Column:
    """Label tracked lines ``shipment_line`` and account-level lines ``non_shipment_line``."""
    return when(is_tracked(), SHIPMENT_LINE).otherwise(NON_SHIPMENT_LINE)
