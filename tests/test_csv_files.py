"""Tests for strict CSV loading. All malformed lines are synthetic."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.plans.ledger import (
    ledger_schema,
    ledger_seed_file_gate,
    ledger_seed_load,
    load_ledger_files,
)
from tallyhouse.plans.ledger_sql import UPLOADED_RECORDS_SQL
from tallyhouse.sources import csv_files
from tallyhouse.streaming.ledger import stream_ledger_files
from tests.odd_tables import INVALID_LINES, VALID_LINES, HEADER
from tests.support import to_multiset, create_df, query, settings


def create_csv_lines_df(spark, lines):
    return create_df(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, start=1)],
        "ledger_csv_lines",
    )


def reference_split_fields(line):
    """Split a CSV line into fields by counting quotes. Raise ValueError if a quote is misplaced."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    for field in fields:
        if '"' not in field:
            yield field
        elif (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        ):
            yield field[1:-1].replace('""', '"')
        else:
            raise ValueError(field)


def parse_by_hand(line):
    """Parse a line in pure Python as a reference. Return its typed values, or None if it is malformed."""

    def parse_digits(text, min_length, max_length):
        if not (
            text.isascii() and text.isdigit() and min_length <= len(text) <= max_length
        ):
            raise ValueError(text)
        return int(text)

    def parse_integer(text):
        parse_digits(text.removeprefix("-"), 1, 18)
        return int(text)

    def parse_date(text):
        return date(
            *(
                parse_digits(part, width, width)
                for part, width in zip(text.split("-"), (4, 2, 2), strict=True)
            )
        )

    def parse_amount(text):
        integer_part, point, fractional_part = text.removeprefix("-").partition(".")
        parse_digits(integer_part, 1, 16)
        parse_digits(fractional_part if point else "0", 1, 2)
        return Decimal(text)

    try:
        fields = zip(
            (parse_integer, parse_integer, parse_date, parse_amount, str),
            reference_split_fields(line),
            strict=True,
        )
        return tuple(parse(text) if text else None for parse, text in fields)
    except ValueError:
        return None


def test_fuzzed_lines_match_reference_parser(spark):
    rng, lines = random.Random(1), []
    while len(lines) < 20_000:
        line = rng.choice([line for line in VALID_LINES if len(line) < 100])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice([*'0139-.,"" x\t\0\\\x85٣', '""', ""])
            line = line[:position] + inserted + line[position + rng.randint(0, 1) :]
        lines.append(line)
    expected = [
        (line_no, *row)
        for line_no, row in enumerate(map(parse_by_hand, lines), start=2)
        if row
    ]
    checked_df = csv_files.check_lines(
        create_csv_lines_df(spark, [HEADER, *lines]), ledger_schema()
    )
    assert 1_000 < len(expected) < 19_000
    assert to_multiset(
        csv_files.good_lines(checked_df).drop("file_name")
    ) == to_multiset(expected)


def test_check_lines_parses_valid_lines_and_reports_rejection_reasons(spark):
    checked_df = csv_files.check_lines(
        create_csv_lines_df(spark, [HEADER, *VALID_LINES, "", *INVALID_LINES]),
        ledger_schema(),
    )
    assert to_multiset(
        csv_files.good_lines(checked_df).select(ledger_schema().names)
    ) == to_multiset(VALID_LINES.values())
    assert to_multiset(
        csv_files.bad_lines(checked_df).select("line_text", "problem")
    ) == to_multiset(INVALID_LINES.items())


def test_check_lines_accepts_custom_schema_of_supported_types(spark):
    schema = StructType.fromDDL(
        "a string, b int, c string, d decimal(3,0), e string, f date"
    )
    lines_df = create_csv_lines_df(
        spark,
        ["header", '"1,2",3,"""",4,,2024-01-02', "x,3000000000,y,4,z,", "x,3,y,4.0,z,"],
    )
    checked_df = csv_files.check_lines(lines_df, schema)
    assert to_multiset(csv_files.good_lines(checked_df)) == to_multiset(
        [("a.csv", 2, "1,2", 3, '"', 4, None, date(2024, 1, 2))]
    )
    assert to_multiset(
        csv_files.bad_lines(checked_df).select("problem")
    ) == to_multiset([("bad b",), ("bad d",)])


def test_line_numbers_are_preserved_across_file_splits(spark, warehouse, tmp_path):
    lines = [HEADER] + [
        HEADER if line_no % 97 == 0 else f"{line_no},1,,2,x"
        for line_no in range(2, 3001)
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a b+c.csv").write_text("\r\n".join(lines))
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"1,1,,2,header\n\nbroken\n")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ledger_df = load_ledger_files(warehouse, str(input_dir)).read()
    assert to_multiset(ledger_df.select("transaction_id")) == to_multiset(
        (line_no,) for line_no in range(2, 3001) if line_no % 97
    )
    assert to_multiset(
        warehouse.table("ledger_bad_lines").read().select("file_name", "line_no")
    ) == to_multiset(
        [
            ("packed.csv.gz", 3),
            *(("a b+c.csv", line_no) for line_no in range(97, 3001, 97)),
        ]
    )


def test_large_upload_is_split_into_part_files_and_fully_loaded(
    spark, warehouse, tmp_path
):
    lines_df = create_csv_lines_df(
        spark, [HEADER, *(f"{index},1,,2,x" for index in range(95))]
    )
    csv_files.write_uploads(
        lines_df, str(tmp_path / "inbox"), ledger_schema(), lines_per_part=10
    )
    paths = sorted(
        (tmp_path / "inbox").rglob("part-*"), key=lambda path: path.parent.name
    )
    parts = [path.read_text().splitlines() for path in paths]
    assert len(parts) == 10 and all(part[0] == HEADER for part in parts)
    assert [line for part in parts for line in part[1:]] == [
        f"{index},1,,2,x" for index in range(95)
    ]
    assert load_ledger_files(warehouse, str(tmp_path / "inbox")).read().count() == 95


def test_invalid_lines_keep_line_numbers_across_part_files(spark, warehouse):
    invalid_line_nos = [2, 100_000, 100_001, 100_005, 200_001]
    text_col = (
        when(col("id").isin(invalid_line_nos), "broken")
        .otherwise("1,1,,2,x")
        .alias("line_text")
    )
    lines_df = spark.range(1, 200_003).select(
        lit("a.csv").alias("file_name"), col("id").alias("line_no"), text_col
    )
    for job, quarantine in [
        (ledger_seed_load, "ledger_bad_lines"),
        (stream_ledger_files, "uploaded_ledger_bad_lines"),
    ]:
        assert job(
            spark, {"ledger_csv_lines": lines_df}, warehouse
        ).count() == 200_001 - len(invalid_line_nos)
        assert to_multiset(
            warehouse.table(quarantine).read().select("line_no")
        ) == to_multiset([line_no] for line_no in invalid_line_nos)


def test_loading_twice_quarantines_each_invalid_line_once(spark, odd_tables, warehouse):
    first_load = to_multiset(ledger_seed_load(spark, odd_tables, warehouse))
    assert to_multiset(ledger_seed_load(spark, odd_tables, warehouse)) == first_load
    expected = query(
        odd_tables,
        f"SELECT file_name, line_text FROM ({UPLOADED_RECORDS_SQL}) WHERE NOT good",
    )
    assert to_multiset(
        warehouse.table("ledger_bad_lines").read().select("file_name", "line_text")
    ) == to_multiset(expected)


def test_file_validation_loads_only_fully_valid_files(spark, odd_tables, warehouse):
    ledger_seed_file_gate(spark, odd_tables, warehouse)
    expected_sql = f"""SELECT * EXCLUDE (file_name, line_no, line_text, good) FROM ({UPLOADED_RECORDS_SQL})
                QUALIFY bool_and(good) OVER (PARTITION BY file_name)"""
    assert (
        to_multiset(warehouse.table("ledger").read())
        == to_multiset(query(odd_tables, expected_sql))
        != to_multiset([])
    )


def test_file_validation_reports_on_files_on_disk(spark, warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, records in {
        "clean": "1,,,2.5,\n\n2,,,1,",
        "broken": "3,,,9,\nbad\nbad",
        "bare": "",
    }.items():
        (input_dir / name).write_text(f"0,,,100,header\n{records}")
    assert to_multiset(
        ledger_seed_file_gate(spark, {}, warehouse, folder=str(input_dir))
    ) == to_multiset(
        [
            ("clean", 2, 0, None, True, 3.5),
            ("broken", 1, 2, 3, False, 0),
            ("bare", 0, 0, None, True, 0),
        ]
    )
    assert to_multiset(
        warehouse.table("ledger").read().select("transaction_id")
    ) == to_multiset([(1,), (2,)])


def test_read_seed_infers_schema_or_fails_on_declared_schema_mismatch(spark, tmp_path):
    (seed_path := tmp_path / "seed.csv").write_text(
        'id,day,note\n1,2024-03-01,"say ""hi"""\n'
    )
    assert to_multiset(csv_files.read_seed(spark, str(seed_path))) == to_multiset(
        [(1, date(2024, 3, 1), 'say "hi"')]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        csv_files.read_seed(
            spark, str(seed_path), "id bigint, day date, note int"
        ).collect()
