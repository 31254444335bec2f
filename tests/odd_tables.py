"""Generate a small synthetic store by randomly sampling edge-case values.

The value pools are small, so ties, duplicates, cycles and null keys are common. The data is also
skewed: one charge accounts for about a third of the rows.
"""

from __future__ import annotations

import hashlib
import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    BASE_TIMESTAMP,
    make_load_event,
    raw_values,
    make_file_record,
    write_tables,
)

_NUMBERS = [
    None,
    "",
    "k1",
    " K1 ",
    "K1\t",
    "Ä",
    "\U0001f4e6",
    *(f"K{n}" for n in range(60)),
]
_DATES = [
    *(None, "2025-02-30", "45892", "0000-01-01", "2024-12-30", "1/5/2025", "20250106"),
    *("2025-01-31T23:59", "2025-05-31 junk", "2025-06-01", " 2025-08-24 "),
]
_AMOUNTS = [
    None,
    "NaN",
    "0",
    "-0.0",
    "4",
    "4.00",
    "-4",
    "1e1",
    "-1e1",
    ".5",
    "7.25",
    "1,5",
]
_FIELDS = {
    "account_number": [None, "A", "A", "a", "B", " "],
    "invoice_number": [None, "I1", "I2"],
    "invoice_currency_code": [None, "USD", "USD", "USD", "USD"],
    "invoice_date": _DATES,
    "transaction_date": [
        None,
        "2025-01-02",
        "1/2/2025",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ],
    "delivery_date": _DATES,
    "tracking_number": _NUMBERS,
    "lead_shipment_number": [None] * 2000 + _NUMBERS + ["unbilled"] * 9,
    "original_tracking_number": [None] * 500 + _NUMBERS + ["unbilled"] * 3,
    "shipment_reference_number_2": [None, None, "R", "r"],
    "customer_reference_number": [None, "R", "two\nlines " * 300],
    "package_quantity": [None, "1", "+2", "1.0", "2147483648"],
    "entered_weight": [None, "0", "1.2", "5"],
    "billed_weight": [None, "-1", "2", "5", "5.000001", "999999999999.999999"],
    "entered_weight_unit_of_measure": [None, "L", "K"],
    "billed_weight_unit_of_measure": [None, "L", "L"],
    "package_dimensions": [None, "1x1x1"],
    "zone": [None, "002", *["2"] * 20],
    "charge_category_code": [None, "SHP", "SHP", "ADJ", "RTN"],
    "charge_category_detail_code": [None, "MAN", "WWS"],
    "charge_description_code": [
        None,
        "3",
        "3",
        "003",
        "FSC",
        "fsc",
        "RES",
        "HRS",
        "PFC",
    ],
    "charge_description": [None, "Fee", "fee"],
    "invoice_amount": _AMOUNTS,
    "incentive_amount": _AMOUNTS,
    "net_amount": _AMOUNTS * 20 + ["300", "9000", "250000"],
}
_SKEWED_CHARGE = {
    "invoice_number": "I1",
    "account_number": "A",
    "tracking_number": "K0",
    "transaction_date": None,
    "charge_description_code": "RES",
    "charge_description": None,
}
_CELLS = [None, "", " ", "\u00a0\u3000", "\x1c\x85", "\u200b", " a b\t", "0"]
_JSON = [
    None,
    "",
    "[",
    "null",
    "{}",
    "[1]",
    '["a", ["b"]]',
    "['a']",
    '["a"] x',
    " [ ] ",
]
_LOAD_IDS = [f"L{n}" for n in range(12)]


def _make_random_row(rng: Random, row_id: int) -> dict:
    fields = {name: rng.choice(pool) for name, pool in _FIELDS.items()}
    if rng.random() < 0.4:
        fields |= _SKEWED_CHARGE | {
            "net_amount": rng.choice(["4", "4", "4.0", "4e0", "-4"])
        }
    load_id = rng.choice(_LOAD_IDS)
    values = [*raw_values(**fields), "stray"]
    return {
        "bronze_row_id": row_id,
        "file_id": rng.choice([load_id.replace("L", "F")] * 9 + ["F0"]),
        "load_event_id": load_id,
        "row_number": rng.randint(-2, 130),
        "raw_values": values[: rng.choice([244] * 20 + [0, 21, 245])],
        "ingested_at": BASE_TIMESTAMP
        + timedelta(days=rng.randint(4, 6), hours=rng.choice([11, 12])),
    }


def _make_random_load_update(rng: Random, update_id: int) -> dict:
    return make_load_event(
        update_id=update_id,
        load_event_id=rng.choice([None, *_LOAD_IDS]),
        file_id=rng.choice([None, "unknown", *["F1"] * 8]),
        started_at=rng.choice([None, *[BASE_TIMESTAMP] * 8]),
        status=rng.choice([None, "success", "STARTED", "STARTED", "SUCCESS", "FAILED"]),
        rows_read=rng.choice([None, -1, *range(8)]),
        rows_inserted=rng.choice([None, -1, *range(8)]),
        error_message=rng.choice([None, "", "\U0001f4e6" * 5001]),
    )


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the edge-case tables and return their folder path."""
    rng = Random(seed)
    statuses = ["SUCCESS"] * 7 + ["STARTED"] * 3 + ["FAILED"]
    decoded_rows = [
        {
            "load_event_id": load_id,
            "sheet_row": sheet_row,
            "cells": rng.choices(_CELLS, k=width),
        }
        for load_id in _LOAD_IDS[5:]
        for sheet_row in rng.sample(range(1, 60), 12)
        for width in [0 if load_id == "L8" else rng.choice([0, 1, 2, 250])]
    ]
    updates = [_make_random_load_update(rng, update_id) for update_id in range(-5, 60)]
    filenames = [
        "a_082325.xlsx",
        "20250823.xlsx",
        "b_1234567.xlsx",
        "c.v2_999999.xlsx",
        ".xlsx",
    ]
    ignored_paths = ["~$a.xlsx", "a.XLSX", "old/a.xlsx", "a.xlsx.csv"]
    return write_tables(
        folder,
        invoice_row=[
            _make_random_row(rng, row_id)
            for row_id in rng.sample(range(-50, 5000), 900)
        ],
        load_event=[
            make_load_event(
                load_id,
                status,
                rows_inserted=rng.randint(-1, 3),
                error_message="left over",
            )
            for load_id, status in zip(_LOAD_IDS, statuses)
        ]
        + [
            make_load_event("L1 again", "FAILED", file_id="F1"),
            make_load_event("L99", "unheard of"),
        ],
        file_registry=[
            make_file_record(
                f"F{n}",
                original_filename=rng.choice(filenames),
                file_hash_sha256=hashlib.sha256(b"x" * n).hexdigest(),
                file_size_bytes=n - 1,
            )
            for n in [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 20]
        ],
        inbox_file=[
            {
                "path": path,
                "modified_at": BASE_TIMESTAMP,
                "content": b"x" * rng.choice([0, 7, 20, 21, 22]),
            }
            for path in [
                *filenames,
                *ignored_paths,
                *(f"copy {n}.xlsx" for n in range(20)),
            ]
        ],
        decoded_row=decoded_rows + rng.choices(decoded_rows, k=30),
        load_update=updates + rng.choices(updates, k=20),
        incoming_row=[
            {
                "arrival_id": arrival_id,
                "file_id": rng.choice([None, "unknown", *["F1"] * 12]),
                "load_event_id": rng.choice([None, "unknown", *["L1", "L7"] * 6]),
                "row_number": rng.choice([None, 0, *range(1, 8), *[500] * 5]),
                "raw_json": rng.choice(
                    _JSON + [json.dumps(rng.choices(_CELLS, k=3))] * 12
                ),
                "sent_at": BASE_TIMESTAMP,
            }
            for arrival_id in rng.sample(range(1000), 200)
        ],
    )
