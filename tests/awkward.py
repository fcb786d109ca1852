"""A small synthetic shop dataset made up mostly of edge cases.

Columns have low cardinality, so ties, duplicates and nulls are common. Foreign keys are skewed,
with a hot key in a third of the rows, and amounts reach the limits of their types. The CSV lines
are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tillroll.schema import ORDERS, SHOP_TABLES, Table

TABLE_ROW_COUNTS = {
    "categories": 9,
    "marketing_channels": 7,
    "customers": 90,
    "products": 60,
    "shop_orders": 420,
    "order_items": 900,
    "payments": 380,
    "shipments": 400,
    "order_returns": 150,
    "reviews": 250,
}

CATEGORICAL_VALUES = {
    "order_status": ["Delivered", "Cancelled", "Cáncelled", "On Hold"],
    "payment_status": ["Paid", "Paíd", "Failed", "Faîled", "Refunded"],
    "return_status": ["Refunded", "Rejected"],
    "category_name": ["Tools", "Fashion", "Café"],
    "category_name_raw": ["home and kitchen", "fàshion", "Cafe", "tools"],
    "email": [
        f"{name}{i}@shop.test" for name in ("zoë", "zoe", "sam") for i in range(14)
    ],
}
LABELS = ["Côte", "Cote", "North", 'Say "hi", Sam', "back\\slash", "😊"]

SAMPLE_DATES = [
    date(2024, 1, 29) + timedelta(n)
    for n in (0, 1, 2, 3, 4, 8, 28, 31, 32, 95, 364, 365, 700)
]
SAMPLE_DATES += [date(2025, 7, 1), date(2025, 9, 30), date(2025, 10, 1)]
# The first timestamp does not exist in time zones where DST starts that night.
SAMPLE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30) + timedelta(hours=h) for h in (0, 3.5, 9.5, 21.49, 50)
]
SAMPLE_TIMESTAMPS += [datetime(1969, 12, 31, 23, 59, 59)]

EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        " ",
        "x",
        " 1",
        "1 ",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1.005",
        "1e2",
        "١",
        "128",
        "-128",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "99999999.99",
        "100000000",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-04-31",
        "1900-02-29",
        "0999-01-01",
        "1000-01-01",
    ),
    *("2024-1-1", "2024-01-01 24:00:00", "2024-01-01 23:59:60", "2024-01-01T01:01:01"),
    *('""', '"1"', '"', 'a"b', '"a"b', '"a""b"', ' "a"', '","', "1 ", "\\N"),
    *("😊" * 10, "😊" * 11, "é" * 50, "y" * 51, '"' + '""' * 50 + '"', "z" * 256),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the ten shop tables and the two feeds."""
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {}
    for name, table in SHOP_TABLES.items():
        keys = rng.sample(
            [*range(-3, 2 * TABLE_ROW_COUNTS[name]), 2**40, 2**62],
            TABLE_ROW_COUNTS[name],
        )
        tables[name] = [
            {**_generate_row(rng, table, tables), table.key: key} for key in keys
        ]

    for review, item in zip(
        tables["reviews"][::2], rng.choices(tables["order_items"][:70], k=200)
    ):
        review.update(order_id=item["order_id"], product_id=item["product_id"])
    tables["csv_lines"] = _generate_csv_lines(rng, tables)
    tables["order_updates"] = _generate_order_updates(rng, tables)
    tables["payments"] += _generate_payment_failure_burst()
    return tables


def _generate_payment_failure_burst() -> list[dict]:
    attempts = [(SAMPLE_TIMESTAMPS[0], "Paid")] * 30 + [
        (SAMPLE_TIMESTAMPS[4], "Faîled"),
        (SAMPLE_TIMESTAMPS[4], None),
    ] * 12
    return [
        {
            "payment_id": payment_id,
            "payment_method": "Chèque",
            "payment_date": timestamp,
            "payment_status": status,
        }
        for payment_id, (timestamp, status) in enumerate(attempts, 10_000)
    ]


def _generate_row(rng: random.Random, table: Table, tables: dict) -> dict:
    row = {
        column: _value(rng, column, data_type)
        for column, data_type in table.columns.items()
    }
    for column, parent in table.foreign_keys.items():
        parent_keys = [
            parent_row[SHOP_TABLES[parent].key] for parent_row in tables[parent]
        ]
        # Limit skew in payments: the cleaned view grows quadratically with payments per order.
        hot_key_fraction = 0.02 if table.name == "payments" else 0.33
        row[column] = rng.choices(
            [parent_keys[0], None, 5_000, rng.choice(parent_keys)],
            [hot_key_fraction, 0.05, 0.03, 0.92 - hot_key_fraction],
        )[0]
    return row


def _value(rng: random.Random, column: str, data_type: str):
    if rng.random() < 0.12:
        return None
    if data_type.startswith("decimal"):
        precision, scale = map(int, data_type[8:-1].split(","))
        max_value = "9" * (precision - scale) + "." + "9" * scale
        typical_values = (
            ["0", "1", "1.01", "25.5", "-3.33", "80"] if scale == 2 else ["0", "4.5"]
        )
        return rng.choice(
            [max_value, "-" + max_value] if rng.random() < 0.02 else typical_values
        )
    if data_type == "int":
        return rng.choice(
            [2**31 - 1, -(2**31)] if rng.random() < 0.02 else [-1, 0, 1, 1, 2, 5, 6]
        )
    values_by_type = {
        "tinyint": [0, 1],
        "date": SAMPLE_DATES,
        "timestamp_ntz": SAMPLE_TIMESTAMPS,
    }
    if data_type in values_by_type:
        return rng.choice(values_by_type[data_type])
    word = rng.choice(CATEGORICAL_VALUES.get(column, LABELS))
    variants = [
        word,
        word.upper(),
        word.lower(),
        f" {word}",
        f"{word} ",
        f"{word}\t",
        "",
        "  ",
    ]
    max_length = int(data_type[8:-1]) if data_type.startswith("varchar") else None
    return rng.choices(variants, [10, 3, 3, 1, 1, 1, 1, 1])[0][:max_length]


def _generate_order_updates(rng: random.Random, tables: dict) -> list[dict]:
    existing_ids = [order["order_id"] for order in tables[ORDERS.name][:40]]
    order_ids = [
        *existing_ids,
        *range(9_000, 9_015),
        None,
        None,
        *[existing_ids[0]] * 28,
    ]
    timestamps = [None, *(datetime(2026, 1, 1, 0, 0, 0, 250 * n) for n in range(40))]
    updates = [
        {
            **_generate_row(rng, ORDERS, tables),
            "order_id": rng.choice(order_ids),
            "update_id": update_id,
            "updated_at": rng.choice(timestamps),
            "received_at": datetime(2026, 1, 9),
        }
        for update_id in rng.sample(range(-50, 1_000), 330)
    ]
    return rng.sample(updates + updates[:30], 360)


def _generate_csv_lines(rng: random.Random, tables: dict) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    lines = [
        ("unknown", "unknown.csv", 2, "1,2"),
        ("Reviews", "Reviews.csv", 2, "1,,,,,,,"),
    ]
    for name, table in SHOP_TABLES.items():
        header = ",".join(table.columns)
        texts = [header, "", header]
        for row in tables[name] + rng.choices(tables[name], k=60):
            fields = [format_field(row[column]) for column in table.columns]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
            if rng.random() < 0.03:
                fields = rng.choice([fields[:-1], [*fields, ""]])
            texts.append(",".join(fields))
        lines += [
            (name, f"{name}_{n % 2}.csv", n, text) for n, text in enumerate(texts, 1)
        ]
    rng.shuffle(lines)
    columns = ("target_table", "file_name", "line_no", "line_text")
    return [{"line_id": n, **dict(zip(columns, line))} for n, line in enumerate(lines)]
