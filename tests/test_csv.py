"""Tests for CSV field parsing, line reading and file imports. All malformed input is synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from clickledger import schemas
from clickledger.functions import csv_fields
from clickledger.plans.imports import import_events, import_tables
from clickledger.sources.location import Location, read_table
from clickledger.sources.text_files import read_lines
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

PARSER_CASES = {
    csv_fields.split_fields: {
        "": [""],
        "a, b,": ["a", " b", ""],
        '"a,b","""",c\\,""': ["a,b", '"', "c\\", ""],
        f'"{"x" * 200_000}",1': ["x" * 200_000, "1"],
        'a,"b': None,
        '"a"b': None,
    },
    csv_fields.as_whole_number: {
        "98": 98,
        "-98.00": -98,
        "3.000000076E9": 3_000_000_076,
        "9.007199254740993E15": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "1200e-2": 12,
        "0E5": 0,
        **dict.fromkeys(
            ["9223372036854775808", "9.3E18", "98.5", "1E-30", "1E9999", "1E-9999"]
        ),
        **dict.fromkeys(["1.00000000000000000000001", "", " 1", "1\n", "E1", "."]),
    },
    csv_fields.as_double: {
        "1.5": 1.5,
        "-.5e1": -5.0,
        **dict.fromkeys(["1e999", "NaN", "Infinity", "1d", "0x1p3", "1,5", ""]),
    },
    csv_fields.as_int: {"+7": 7, "2147483648": None, "7.0": None},
    csv_fields.as_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    csv_fields.as_timestamp: {
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        **dict.fromkeys(
            ["2024-03-10 24:00:00", "2024-03-10", "2024-03-10 02:30:00+01"]
        ),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parses_fields_strictly(spark, parse):
    lines_df = make_df(
        spark, schemas.FILE_LINES, [{"line": text} for text in PARSER_CASES[parse]]
    )
    assert (
        dict(
            collect_sorted_rows(
                lines_df.select("line", parse(col("line")).alias("value"))
            )
        )
        == PARSER_CASES[parse]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    files = {
        "big one+.csv": ["", *map(str, range(3_000))],
        "run%1/é.csv": ["head", "", "x"],
    }
    root = tmp_path / "a folder"
    (root / "run%1").mkdir(parents=True)
    for name, lines in files.items():
        (root / name).write_text("\n".join(lines) + "\n")
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert collect_sorted_rows(read_lines(spark, str(root))) == [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


ROLE_EXPORT_CSV = (
    ",".join(schemas.ROLE.names) + "\n"
    '1,a\\,2022-03-13 02:30:00,"",2022-01-01 00:00:00.000120,1,"x, ""y""\n", 007 ,😀,\n'
    "9007199254740993,a\\,,,,,,,,\n"
)


def test_import_is_lossless_and_idempotent(spark, tmp_path):
    (tmp_path / "role.csv").write_text(ROLE_EXPORT_CSV)
    exports = {"master_role": f"{tmp_path}/role.csv"}
    for _ in range(2):
        profile = import_tables(spark, exports, f"{tmp_path}/tables")
    created = datetime(2022, 3, 13, 2, 30)
    modified = datetime(2022, 1, 1, 0, 0, 0, 120)
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/tables", "master_role")
    ) == [
        (1, "a\\", created, None, modified, 1, 'x, "y"\n', " 007 ", "😀", None),
        (2**53 + 1, "a\\", *[None] * 8),
    ]
    column_stats = {row[1]: row[2:] for row in collect_sorted_rows(profile)}
    assert len(column_stats) == len(schemas.ROLE)
    assert column_stats["id"] == (2, 0, 2, None)
    assert column_stats["created_by"] == (2, 0, 1, 4)
    assert column_stats["last_modified_by"] == (2, 2, 0, 0)
    assert column_stats["description"] == (2, 1, 1, 1)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("id,group_id,campaign_id,company_id\n1,2,3,4\n", "header does not conform"),
        ("id,campaign_id,group_id\n1,2,3\n", "Number of column in CSV header"),
        ("id,campaign_id,group_id,company_id\n1.5,2,3,4\n", "CAST_INVALID_INPUT"),
    ],
)
def test_import_fails_on_invalid_header_or_value(spark, tmp_path, text, complaint):
    (tmp_path / "job.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        import_tables(spark, {"job": f"{tmp_path}/job.csv"}, f"{tmp_path}/tables")


def test_event_import_appends_and_preserves_id_precision(spark, tmp_path):
    table = Location(f"{tmp_path}/events", "orc")
    header = ",".join(schemas.TRACKING.names)
    for index, line in enumerate(
        ['"key\n",NaN,,Click ,,9007199254740993.0,-1.0,', ",,,,,,,"]
    ):
        (tmp_path / f"{index}.csv").write_text(f"{header}\n{line}\n")
        import_events(spark, f"{tmp_path}/{index}.csv", table)
    null_row, (key, bid, *rest) = collect_sorted_rows(
        table.read(spark, schemas.TRACKING)
    )
    assert null_row == (None,) * 8
    assert key == "key\n" and math.isnan(bid)
    assert rest == [None, "Click ", None, 2**53 + 1, -1, None]
