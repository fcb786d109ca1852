"""Test CSV validation rules and round-tripping rows through CSV files."""

from __future__ import annotations

import calendar
import csv
import gzip
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    get_executed_plan,
    make_df,
    list_intermediate_tables,
    collect_simplified_rows,
    make_records,
    collect_rows,
    select,
)
from tillroll.plans.load import read_csv_table
from tillroll.schema import CHANNELS, SHOP_TABLES
from tillroll.sinks.runs import Run
from tillroll.sources.csv_files import load_table, read_csv_files
from tillroll.sources.csv_format import valid_field_pattern
from tillroll.sources.csv_lines import validate_lines, parse_typed_rows


def accepted(spark, data_type, fields):
    fields_df = spark.createDataFrame([(field,) for field in fields], "field string")
    return {
        f
        for (f,) in collect_rows(
            fields_df.filter(
                F.col("field").rlike(rf"\A{valid_field_pattern(data_type)}\z")
            )
        )
    }


@pytest.mark.parametrize(
    "declared, bits", [("tinyint", 8), ("int", 32), ("bigint", 64)]
)
def test_accepts_only_integers_within_type_range(spark, declared, bits):
    limit = 2 ** (bits - 1)
    boundary_values = {
        limit + step * 10**exponent for exponent in range(21) for step in range(-9, 10)
    }
    magnitudes = {
        *range(300),
        *(10**n - d for n in range(22) for d in (0, 1)),
        *map(abs, boundary_values),
    }
    fields = {
        f"{prefix}{magnitude}"
        for magnitude in magnitudes
        for prefix in ("", "-", "0", "-" + "0" * 20)
    }
    assert accepted(spark, declared, fields) == {
        f for f in fields if -limit <= int(f) < limit
    }


def test_accepts_only_valid_calendar_dates(spark):
    years = [0, 400, 999, 1000, 1200, 1582, 1900, 2000, 2023, 2024, 2100, 9996, 9999]
    candidate_dates = [(y, m, d) for y in years for m in range(14) for d in range(33)]
    candidate_dates += [(year, 2, 29) for year in range(1000, 10_000)]
    valid_dates = [
        (y, m, d)
        for y, m, d in candidate_dates
        if y > 999 and 0 < m < 13 and 0 < d <= calendar.monthrange(y, m)[1]
    ]

    def format_dates(dates):
        return {f"{y:04}-{m:02}-{d:02}" for y, m, d in dates}

    assert accepted(spark, "date", format_dates(candidate_dates)) == format_dates(
        valid_dates
    )


@pytest.mark.parametrize(
    "declared, valid, invalid",
    [
        (
            "int",
            ["", '""', '"-7"'],
            [" 7", "7 ", "+7", "-", "7.0", "٧", '"7', '7"', "7\n"],
        ),
        (
            "decimal(3,1)",
            ["0", "-99.9", "0099", '"1.5"'],
            ["100", "1.25", ".5", "5.", "1e1", "£1"],
        ),
        (
            "timestamp_ntz",
            ["2024-02-29 23:59:59"],
            ["2024-02-29 24:00:00", "2024-02-29"],
        ),
        (
            "varchar(2)",
            ["😊😊", "  ", '""""""', '",a"', "\\"],
            ["abc", " a ", '"a""b"', 'a"'],
        ),
    ],
)
def test_enforces_strict_field_formats(spark, declared, valid, invalid):
    assert accepted(spark, declared, valid + invalid) == set(valid)


def test_preserves_text_and_quarantines_invalid_lines(spark, tmp_path):
    long_text = 'say "hi", ' * 30_000
    # Synthetic lines, some of them intentionally corrupted.
    raw_lines = [
        "review_id,order_id,product_id,customer_id,rating,review_title,review_text,review_date",
        '1,,,,6, padded ,"a ""quote"", a \\ and 😊",2024-02-29',
        '"",,,,,"","' + long_text.replace('"', '""') + '",',
        "3,,,,five,,,",
        '4,,,,,,"never closed,',
        "",
    ]
    records = make_records(
        "line_id target_table file_name line_no line_text",
        *(
            (i, "reviews", "reviews.csv", i, text)
            for i, text in enumerate(raw_lines, 1)
        ),
    )
    reviews_df = read_csv_table(
        make_df(spark, "csv_lines", records), "reviews", str(tmp_path)
    )
    assert collect_simplified_rows(reviews_df.orderBy("line_id")) == [
        (2, 1, None, None, None, 6, " padded ", 'a "quote", a \\ and 😊', "2024-02-29"),
        (3, None, None, None, None, None, None, long_text, None),
    ]
    quarantine_df = (
        Run.latest(spark, str(tmp_path)).read("quarantine").orderBy("line_no")
    )
    assert collect_simplified_rows(quarantine_df, "line_text", "reason") == list(
        zip(raw_lines[3:], ["bad_value", "malformed", "malformed"])
    )


def test_all_tables_round_trip_through_csv(spark, awkward_dir, tmp_path):
    rows_by_table = {name: select(awkward_dir, f"FROM {name}") for name in SHOP_TABLES}
    for name, table in SHOP_TABLES.items():
        with (tmp_path / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([table.columns, *rows_by_table[name]])

    validated_df = validate_lines(read_csv_files(spark, str(tmp_path)))
    for name, rows in rows_by_table.items():
        expected = [[None if value == "" else value for value in row] for row in rows]
        assert to_multiset(
            collect_rows(parse_typed_rows(validated_df, name))
        ) == to_multiset(expected)


def test_lines_are_numbered_across_splits_and_files(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    raw_lines = [f"{i},{Decimal(i) / 8}" if i % 50 else "" for i in range(1, 402)]
    files = {
        ("customers", "Customers.CSV"): [
            SHOP_TABLES["customers"].header.upper(),
            *raw_lines,
        ],
        ("shop_orders", "orders_feb.csv"): [
            SHOP_TABLES["shop_orders"].header,
            *raw_lines,
        ],
        ("order_returns", "returns.csv.gz"): [
            SHOP_TABLES["order_returns"].header,
            *raw_lines,
        ],
    }
    for (_, name), lines in files.items():
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    expected = [
        (*file, *line) for file, lines in files.items() for line in enumerate(lines, 1)
    ]
    lines = read_csv_files(spark, str(tmp_path))
    assert sorted(collect_rows(lines)) == [
        (i, *line) for i, line in enumerate(expected, 1)
    ]


def test_rejects_file_name_matching_no_table(spark, tmp_path):
    (tmp_path / "ordersheet.csv").write_text(SHOP_TABLES["shop_orders"].header)
    with pytest.raises(ValueError, match="ordersheet.csv"):
        read_csv_files(spark, str(tmp_path))


@pytest.mark.parametrize(
    "first_line", ["channel_id,channel_group,channel_name", "1,Search,Paid"]
)
def test_rejects_reordered_or_missing_header(spark, tmp_path, first_line):
    (tmp_path / "marketing_channels_1.csv").write_text(
        f"{CHANNELS.header}\n3,Radio,Paid\n"
    )
    (tmp_path / "marketing_channels_2.csv").write_text(f"{first_line}\n2,Mail,Owned\n")
    with pytest.raises(
        Exception, match="marketing_channels_2.csv: line 1 is not the header"
    ):
        read_csv_files(spark, str(tmp_path))
    with pytest.raises(Exception, match="marketing_channels_2.csv"):
        load_table(spark, "marketing_channels", str(tmp_path)).count()


def test_single_file_loads_in_one_scan_and_fails_on_invalid_line(spark, tmp_path):
    file = tmp_path / "any name.txt"
    tables_before = list_intermediate_tables(spark)
    file.write_text(
        f'\ufeff{CHANNELS.header}\r\n"1", Search\\ ,\r\n,"Mail, paid",Owned \r\n'
    )
    channels_df = load_table(spark, "marketing_channels", str(file))
    assert set(collect_rows(channels_df)) == {
        (1, " Search\\ ", None),
        (None, "Mail, paid", "Owned "),
    }
    assert (
        "Exchange" not in get_executed_plan(channels_df)
        and list_intermediate_tables(spark) == tables_before
    )

    file.write_text(f"{CHANNELS.header}\n1,Search,\ntwo,Mail,\n")
    with pytest.raises(Exception, match="bad_value in the line two,Mail,"):
        load_table(spark, "marketing_channels", str(file)).collect()
