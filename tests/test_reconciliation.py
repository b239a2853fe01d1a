"""Tests for reconciling a release with its source, using deliberately corrupted synthetic data."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cloakroom import DeidSpec, Release, deidentify
from cloakroom.custody.reconciliation import reconcile
from tests.support import NAN, table

SCHEMA = (
    "person string, day date, seen timestamp, noted timestamp_ntz, name string, v double,"
    " tags map<string,int>"
)
BEFORE_DST_TRANSITION = datetime(2024, 3, 9, 2, 30, 0, 1)
ROWS = [
    (
        "a",
        date(2024, 3, 1),
        BEFORE_DST_TRANSITION.replace(tzinfo=UTC),
        None,
        "x",
        14.0,
        {"k": 1},
    ),
    ("a", None, None, BEFORE_DST_TRANSITION, "y", NAN, {}),
    ("", date(1960, 1, 1), None, datetime(1959, 12, 31, 23), None, -26.0, None),
    *[(None,) * 7] * 2,
]
SPEC = DeidSpec(["person"], ["day", "seen", "noted"], (1, 200), ["name"], {"v": 10})

VISITS = [(n, 100 * (1 + n % 4), date(2024, 1, 1 + n % 9)) for n in range(40)]
VISIT_SPEC = DeidSpec(["person"], ["day"], (-15, 15))


@pytest.fixture(scope="module")
def source(spark):
    return table(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def release(source):
    return deidentify(source, SPEC, order_by=["person", "day"], seed=1)


def get_failed_checks(source, release, spec=SPEC):
    checks = reconcile(source, release, spec).collect()
    return {(row.column_name, row.check_name) for row in checks if not row.passed}


def test_valid_release_passes_with_and_without_mapping(source, release):
    assert not get_failed_checks(source, release)
    no_masking_spec = DeidSpec(removed=["person"])
    assert not get_failed_checks(
        source, deidentify(source, no_masking_spec), no_masking_spec
    )


def test_reports_each_corrupted_column(source, release):
    output = release.output.withColumns(
        {
            "person": F.col("person") + 1,
            "seen": F.expr("seen + INTERVAL 1 DAY"),
            "name": F.lit(0).cast("long"),
            "v": F.col("v") + 1,
        }
    )
    assert get_failed_checks(source, Release(output, release.mapping)) == {
        ("person", "codes_mapped"),
        ("seen", "in_tandem"),
        ("name", "blank"),
        ("v", "rounded"),
        (None, "rows_together"),
    }


def test_detects_values_swapped_between_rows_and_incorrect_original_value(
    source, release
):
    swapped_output = release.output.withColumn(
        "v", F.expr("decode(v, 10D, -30D, -30D, 10D, v)")
    )
    mapping = release.mapping.withColumn(
        "original_value", F.expr("nullif(original_value, '')")
    )
    assert get_failed_checks(source, Release(swapped_output, mapping)) == {
        (None, "rows_together"),
        ("person", "originals_mapped"),
        ("person", "ranked"),
    }


def test_detects_duplicate_row_id(source, release):
    corrupted_release = Release._make(
        df.withColumn("row_id", F.expr("least(row_id, 4)")) for df in release
    )
    assert get_failed_checks(source, corrupted_release) == {("row_id", "numbered")}


@pytest.fixture(scope="module")
def visits(spark):
    return table(spark, "n int, person long, day date", VISITS)


@pytest.mark.parametrize(
    "code", ["person * 100", "1L"], ids=["the original id", "always 1"]
)
def test_detects_incorrect_codes_even_when_output_and_mapping_agree(visits, code):
    output, mapping = deidentify(visits, VISIT_SPEC)
    output = output.withColumn("person", F.expr(code))
    mapping = mapping.withColumn("person", F.col("de_id_value").cast("long"))
    mapping = mapping.withColumn("de_id_value", F.expr(code).cast("string")).drop(
        "person"
    )
    failed_checks = get_failed_checks(visits, Release(output, mapping), VISIT_SPEC)
    assert failed_checks == {("person", "ranked"), (None, "rows_together")}


def test_detects_swapped_original_values_in_mapping(visits):
    output, mapping = deidentify(visits, VISIT_SPEC)
    swapped_mapping = mapping.replace(
        {"100": "200", "200": "100"}, subset="original_value"
    )
    assert get_failed_checks(visits, Release(output, swapped_mapping), VISIT_SPEC) == {
        ("person", "ranked")
    }


@pytest.mark.parametrize(
    ("used_range", "failing"),
    [
        ((-15, 15), []),
        ((0, 0), ["offsets_vary"]),
        ((5000, 5000), ["offsets_vary", "offsets_in_range"]),
        ((-90, 15), ["offsets_in_range"]),
    ],
)
def test_date_offsets_must_vary_within_shift_range(visits, used_range, failing):
    release = deidentify(visits, replace(VISIT_SPEC, shift_range=used_range))
    assert get_failed_checks(visits, release, VISIT_SPEC) == {
        (None, check) for check in failing
    }
