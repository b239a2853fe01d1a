"""Tests for reading and writing CSV files. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from cloakroom import read_csv
from cloakroom.jobs.hospital import ENCOUNTER_SCHEMA
from cloakroom.sources.csv_files import load_exports, read_lines, write_csv, write_files
from cloakroom.sources.csv_lines import infer_column_types
from tests import sample
from tests.support import assert_same_rows, settings, table

SCHEMA = (
    StructType()
    .add("id", "long")
    .add("day", "date")
    .add("cost", "double")
    .add("note", "string")
)
LINES_SCHEMA = "file_name string, line_no long, line_text string"


def write_and_load_exports(spark, export_dir, **files):
    for name, lines in files.items():
        (export_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return load_exports(read_lines(spark.read, str(export_dir)), SCHEMA)


@pytest.mark.parametrize("schema", [None, ENCOUNTER_SCHEMA])
def test_read_csv_with_and_without_schema(spark, tmp_path, schema):
    (tmp_path / "stays.csv").write_text(
        ",".join(ENCOUNTER_SCHEMA.names) + "\n" + sample.ENCOUNTERS_CSV
    )
    assert_same_rows(read_csv(spark, str(tmp_path), schema), sample.ROWS)


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_fails_on_reordered_header_or_invalid_value(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_multiline_text_round_trips(spark, tmp_path):
    rows = [
        (1, 'first\nsecond, "quoted"'),
        (2, "ends in a break\n"),
        (3, None),
        (4, " a\tb "),
    ]
    write_csv(table(spark, "id int, remarks string", rows), str(tmp_path / "out"))
    actual_df = read_csv(
        spark, str(tmp_path / "out"), "id int, remarks string", multi_line=True
    )
    assert_same_rows(actual_df, rows)


def test_load_exports_maps_columns_by_header_and_preserves_whitespace(spark, tmp_path):
    result = write_and_load_exports(
        spark,
        tmp_path,
        plain=["id,day,cost,note", '1,2024-02-29,-2.50, a"b ', ",,,"],
        quoted=['"note","cost","day","id"', '"x, ""y""","3","","-9223372036854775808"'],
        windows=["﻿id,day,cost,note\r", "2,,,z\r"],
    )
    assert_same_rows(
        result.rows,
        [
            ("plain", 1, date(2024, 2, 29), -2.5, ' a"b '),
            ("plain", None, None, None, None),
            ("quoted", -(2**63), None, 3.0, 'x, "y"'),
            ("windows", 2, None, None, "z"),
        ],
    )
    assert result.quarantine.isEmpty()


def test_malformed_lines_are_quarantined_not_coerced_to_null(
    spark, tmp_path, any_limits
):
    malformed_lines = [
        *("1,,", "1,,,,", " ", "id,day,cost,note", '1,,,"open', '1,,,"a"b'),
        *(
            f"{number},,,"
            for number in (" 1", "1.0", "1L", "9223372036854775808", "n/a")
        ),
        *(
            f",{day},,"
            for day in ("2023-02-29", "2024-1-1", "2024", "2024-01-01T00:00")
        ),
        *(f",,{cost}," for cost in ("1e3", "NaN", "1d", '"1,000"')),
    ]
    result = write_and_load_exports(
        spark,
        tmp_path,
        mixed=["id,day,cost,note", *malformed_lines, "", "7,,,"],
        shouted=["ID,DAY,COST,NOTE", "1,,,"],
        doubled=["id,id,cost,note", "1,,,"],
        headless=["1,,,", "1,,,"],
    )
    assert_same_rows(result.rows, [("mixed", 7, None, None, None)])
    invalid_header_rows = [
        (name, "1,,,") for name in ("shouted", "doubled", "headless")
    ]
    assert_same_rows(
        result.quarantine,
        [("mixed", line) for line in malformed_lines] + invalid_header_rows,
    )


def test_header_applies_to_every_split_of_large_file(spark, tmp_path, any_limits):
    lines = [
        "note,id,cost,day",
        *[f"x,{n if n % 100 else 'bad'},," for n in range(3000)],
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = write_and_load_exports(spark, tmp_path, large=lines)
    assert sorted(row.id for row in result.rows.collect()) == [
        n for n in range(3000) if n % 100
    ]
    assert result.quarantine.count() == 30


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    result = write_and_load_exports(
        spark, tmp_path, long=["id,day,cost,note", '1,,,"' + 'a,""' * 100_000 + '"']
    )
    assert result.rows.first().note == 'a,"' * 100_000


def test_write_files_groups_by_file_name_and_orders_by_line_number(spark, tmp_path):
    output_dir = tmp_path / "with space"
    lines_df = table(
        spark, LINES_SCHEMA, [("a.csv", 10, "ö"), ("b c.csv", 1, "x"), ("a.csv", 9, "")]
    )
    write_files(lines_df, f"file:{output_dir}")
    assert {path.name: path.read_text() for path in output_dir.iterdir()} == {
        "a.csv": "\nö\n",
        "b c.csv": "x\n",
    }


def test_write_files_preserves_line_order_across_blocks(spark, tmp_path, small_limits):
    line_numbers = range(-1500, 9000, 3)
    lines_df = table(
        spark, LINES_SCHEMA, [("long.csv", n, str(n)) for n in reversed(line_numbers)]
    )
    write_files(lines_df.repartition(5), str(tmp_path))
    assert (tmp_path / "long.csv").read_text() == "".join(
        f"{n}\n" for n in line_numbers
    )


def test_write_files_is_idempotent_and_rejects_conflicting_overwrite(spark, tmp_path):
    for _ in range(2):
        write_files(table(spark, LINES_SCHEMA, [("a.csv", 1, "x")]), str(tmp_path))
    with pytest.raises(Exception, match="exists with other content"):
        write_files(table(spark, LINES_SCHEMA, [("a.csv", 1, "y")]), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.csv": "x\n"
    }


@pytest.mark.parametrize("name", ["../outside.csv", "_hidden.csv"])
def test_write_files_rejects_path_traversal_and_hidden_file_names(
    spark, tmp_path, name
):
    with pytest.raises(Exception, match="plain, visible file"):
        write_files(
            table(spark, LINES_SCHEMA, [(name, 1, "x")]), str(tmp_path / "exports")
        )


def test_type_inference_uses_data_lines_with_matching_field_count(spark):
    lines = [
        "7,big,day,,odd",
        '"1",9223372036854775808,2024-02-29,,2023-02-29',
        "x",
        ",1,,,",
    ]
    lines_df = table(
        spark,
        LINES_SCHEMA,
        [("f", line_no, text) for line_no, text in enumerate(lines)],
    )
    assert_same_rows(
        infer_column_types(lines_df).drop("file_name"),
        [
            (1, "7", "bigint", 1),
            (2, "big", "double", 2),
            (3, "day", "date", 1),
            (4, "", "string", 0),
            (5, "odd", "string", 1),
        ],
    )
