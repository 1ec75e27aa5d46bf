"""Small raw tables of edge-case rows. All names, contacts, card numbers and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.tables import SCHEMAS
from tests.support import create_arrow_table

MAX_AMOUNT = Decimal("9999999999999999.99")
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Zoë",
    "Zoë",
    "ǅ9",
    "カナ１",
    "Ёж٣",
    "￮",
    "𝐀𝟏😀",
    'x,"y"\nz',
]

# Overlapping, adjacent, negative and inverted rate tiers, with gaps between their integer bounds.
RATES = [
    (1, 0, 499, Decimal("0.0100")),
    (2, 500, 999, Decimal("0.0050")),
    (3, 900, 100_000, Decimal("0.0003")),
    (4, -300, -100, Decimal("0.0125")),
    (5, 9_000, 8_000, Decimal("0.5000")),
    (6, 10**15, 10**17, Decimal("0.0001")),
    (7, 200_000, 200_001, Decimal("0.0000")),
    (8, 700, 700, Decimal("-0.0200")),
]

HEADER = "transaction_id,customer_id,transaction_date,amount,transaction_type"
VALID_LINES = {
    "1,2,2024-02-29,3.5,credit": (1, 2, date(2024, 2, 29), Decimal("3.50"), "credit"),
    '"-1","-02","0001-01-01","-0.05","a,""b"""': (
        -1,
        -2,
        date(1, 1, 1),
        Decimal("-0.05"),
        'a,"b"',
    ),
    ",,,,": (None,) * 5,
    '"","","","",""': (None,) * 5,
    "999999999999999999,0,9999-12-31,9999999999999999.99, x ": (
        10**18 - 1,
        0,
        date(9999, 12, 31),
        MAX_AMOUNT,
        " x ",
    ),
    "5,5,,7,dé$1\\pôt ": (5, 5, None, Decimal("7.00"), "dé$1\\pôt "),
    '6,6,1582-10-10,0,"'
    + 'y""' * 20_000
    + '"': (6, 6, date(1582, 10, 10), Decimal("0.00"), 'y"' * 20_000),
}
INVALID_LINES = {
    HEADER: "bad transaction_id",
    " ": "not 5 fields",
    "1,2,2024-01-01,3": "not 5 fields",
    "1,2,2024-01-01,3,credit,": "not 5 fields",
    '1,2,2024-01-01,3,"credit': "not 5 fields",
    '1,2,2024-01-01,3,cre"dit': "not 5 fields",
    '1,2,2024-01-01,3,"a"b': "not 5 fields",
    '1,2,2024-01-01,3,"' + "y" * 100_000: "not 5 fields",
    "+1,2,2024-01-01,3,credit": "bad transaction_id",
    "1000000000000000000,2,2024-01-01,3,credit": "bad transaction_id",
    "1, 2,2024-01-01,3,credit": "bad customer_id",
    "1,٣,2024-01-01,3,credit": "bad customer_id",
    "1,2 ,2024-01-01,3,credit": "bad customer_id",
    "1,2,2023-02-29,3,credit": "bad transaction_date",
    "1,2,2024-1-1,3,credit": "bad transaction_date",
    "1,2,0000-01-01,3,credit": "bad transaction_date",
    "1,2,2024-01-01,3.141,credit": "bad amount",
    "1,2,2024-01-01,3.,credit": "bad amount",
    "1,2,2024-01-01,1e3,credit": "bad amount",
    '1,2,2024-01-01,"1,000",credit': "bad amount",
    "1,2,2024-01-01,10000000000000000,credit": "bad amount",
}
FILE_NAMES = [
    "plain.csv",
    "001",
    "",
    "_hidden.csv",
    ".dot",
    "a b+c%20=:*[x]{y}?.csv.gz",
    "dépôt " + "カナ" * 40,
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table as Parquet under ``folder``. Tables missing from ``tables`` are written empty."""
    for name, ddl in (SCHEMAS | {"events": "ts timestamp_ntz"}).items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Sample rows from small value pools so that nulls, ties, duplicates and boundary cases are all common."""
    rng = random.Random(seed)

    def sample_rows(count, *value_pools):
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    ids = [None, -3, -2, 0, 1, 19, 2**62 + 1, *[7] * 8, *range(20, 32)]
    dates = [
        None,
        date(2021, 11, 30),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    dates += [date(2024, 3, 10), date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 3)]
    amounts = [
        None,
        *map(
            Decimal,
            "0 0.50 -0.50 499 499.50 500 200 -150 -1000 900.01 12.34 200000".split(),
        ),
    ]
    types = [
        None,
        "",
        "Debit",
        " DEBIT ",
        "debit\t",
        "DEBİT",
        "fee",
        *["credit", "debit"] * 5,
    ]
    midnights = [datetime(2024, 3, 21) + timedelta(days=days) for days in range(14)]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(microseconds=1),
        timedelta(hours=12),
    ]
    timestamps = [midnight + offset for midnight in midnights for offset in offsets] + [
        datetime(2024, 3, 10, 2, 30)
    ]
    timestamps += [None] * 15
    prices = [None, 0.0, -5.25, 10.5, 1e9, 0.001]
    cards = [
        None,
        "",
        " - ",
        "0",
        "18",
        "59",
        "0000 0000-0000 0018",
        "0000 0000 0000 0019",
        "x18",
        "18\n",
        "١8",
    ]
    birth_dates = [
        None,
        date(1900, 1, 1),
        date(2000, 2, 29),
        date(2000, 4, 2),
        date(2000, 4, 3),
        date(2024, 4, 2),
    ]
    birth_dates += [date(2024, 4, 3)]
    length_cases = [
        None,
        "",
        *["a"] * 8,
        "é" * 256,
        "😀" * 256,
        "b" * 257,
        "c" * 256 + " ",
    ]
    ship_dates = [None, datetime(2001, 6, 30, 23, 59, 59), datetime(2001, 7, 1)]
    order_dates = [None, datetime(1999, 1, 31, 23, 30), datetime(1999, 2, 1)]

    orders = sample_rows(25, ids, [None, "P", "O", "F", "f", ""], prices, order_dates)
    ledger = sample_rows(150, range(120), ids, dates, amounts, types)
    ledger += [
        (200 + days, 40, date(2024, 3, 1) + timedelta(days), MAX_AMOUNT, "credit")
        for days in range(12)
    ]
    # Account 41 earns interest only until its backdated withdrawal arrives.
    ledger += [
        (300, 41, date(2024, 4, 3), Decimal(10), "credit"),
        (301, 41, dates[2], Decimal(-5000), "debit"),
    ]
    lines = [
        (name, 1, rng.choice([HEADER, "", "9,9,,9,skipped"]))
        for name in [*FILE_NAMES, "header only.csv"]
    ]
    for file_index, name in enumerate([*FILE_NAMES, "no header.csv"]):
        texts = [
            *VALID_LINES,
            "",
            *VALID_LINES,
            *(INVALID_LINES if file_index % 2 else []),
        ]
        lines += [
            (name, 3 + 2 * index, text)
            for index, text in enumerate(rng.sample(texts, len(texts)))
        ]
    basic_strings = EDGE_CASE_STRINGS[:4]
    keys = [*ids, *range(50, 90)]
    customers = sample_rows(
        200,
        keys,
        basic_strings,
        [None, 1],
        [None, 1],
        ids,
        basic_strings,
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
        basic_strings,
        EDGE_CASE_STRINGS,
        timestamps,
        timestamps,
    )
    tied_timestamps = [None, midnights[10]]
    customers += sample_rows(
        40,
        [91, 92],
        [None],
        [1],
        [1],
        [7],
        [""],
        EDGE_CASE_STRINGS,
        EDGE_CASE_STRINGS,
        basic_strings,
        basic_strings,
        tied_timestamps,
        tied_timestamps,
    )

    return {
        "orders": [(key, *order) for key, order in enumerate(orders)],
        "lineitem": sample_rows(
            60,
            [-1, *[5] * 10, *range(3, 35)],
            ids,
            [None, 1, 2],
            *[prices] * 4,
            ship_dates,
        ),
        "transaction_data": ledger,
        "ledger_csv_lines": lines + rng.choices(lines, k=30),
        "interest_rates": RATES,
        "upstream_amounts": sample_rows(20, [*ids, 99], amounts),
        "raw_customer": sample_rows(
            25,
            ids,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            [*basic_strings, "Coast", "coast"],
        ),
        "customer_detail": sample_rows(
            80,
            ids,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            cards,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            birth_dates,
        ),
        "customer_data": customers,
        "customer_address_data": sample_rows(
            50,
            ids,
            EDGE_CASE_STRINGS,
            basic_strings,
            basic_strings,
            basic_strings,
            timestamps,
            timestamps,
        ),
        "stage_customer_feed": sample_rows(
            40, *[length_cases] * 5, [None, datetime(2024, 2, 29), datetime(2024, 3, 1)]
        ),
        "tag_references": sample_rows(
            60,
            [None, "analytics", *["ANALYTICS"] * 3],
            [None, *["PROD"] * 3],
            ["CUSTOMER_DETAILS", "CUSTOMER_CONTACTS"],
            [None, "EMAIL", "email", "CUSTOMERID", "Address", "GONE", "DATEOFBIRTH"],
            ["PII_A", "pii_a", "PII_B", "𝐀", "￮"],
        ),
        "dim_product": sample_rows(25, ids, EDGE_CASE_STRINGS, timestamps),
        "events": sample_rows(10, timestamps),
    }
