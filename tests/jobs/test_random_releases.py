"""Check the invariants of jobs with nondeterministic row ids, offsets or codes."""

import math

import pytest
from pyspark.sql import functions as F

from cloakroom.jobs import (
    custody,
    custody_sql,
    feeds,
    feeds_sql,
    intake,
    intake_sql,
    releases,
    releases_sql,
    rules,
)
from tests.support import (
    assert_numbered,
    assert_release,
    assert_same_rows,
    assert_same_table,
    assert_shifted,
    parametrize_jobs,
)

STAY_DATE_COLUMNS = ["admission_date", "discharge_date"]

# Maps each job to (SQL for the unshifted rows, shifted columns, maximum shift in days).
RELEASE_CASES = {
    releases.deidentify_encounters: (
        releases_sql.UNSHIFTED_ENCOUNTERS,
        STAY_DATE_COLUMNS,
        15,
    ),
    releases.deidentify_with_defaults: (
        releases_sql.ENCOUNTERS_WITH_PATIENT_CODES,
        STAY_DATE_COLUMNS,
        0,
    ),
    releases.deidentify_without_masks: (
        releases_sql.UNSHIFTED_ENCOUNTERS_WITHOUT_IDS,
        [*STAY_DATE_COLUMNS, "last_updated_date"],
        30,
    ),
    releases.deidentify_patients: (
        releases_sql.UNSHIFTED_PATIENTS,
        ["birth_date", "death_date", "registered_local"],
        15,
    ),
    releases.deidentify_lab_results: (
        releases_sql.UNSHIFTED_LAB_RESULTS,
        rules.LAB_TIMES,
        15,
    ),
    releases.deidentify_claims: (
        releases_sql.UNSHIFTED_CLAIMS,
        ["service_date", "paid_date"],
        15,
    ),
    releases.deidentify_wide_forms: (
        releases_sql.UNSHIFTED_FORMS,
        [f"date_{number:02}" for number in range(1, 9)],
        15,
    ),
    releases.release_joined_extract: (releases_sql.JOINED_EXTRACT, [], 0),
    releases.restart_release_after_stop: (releases_sql.CODES_WITH_ORIGINALS, [], 0),
    intake.csv_to_release: (intake_sql.UNSHIFTED_VALID_LINES, STAY_DATE_COLUMNS, 15),
}


@parametrize_jobs(*RELEASE_CASES)
def test_release_matches_reference_query_except_for_ids_and_offsets(
    tables, result, job
):
    sql, shifted_cols, max_shift = RELEASE_CASES[job]
    assert_release(result, tables.arrow(sql), shifted_cols, max_shift)


@parametrize_jobs(releases.publish_mapping_table)
def test_mapping_has_both_cells_of_every_input_row(tables, result):
    assert_same_table(
        result.drop("row_id"), tables.arrow(releases_sql.ENCOUNTER_MAPPING_CELLS)
    )

    cells = {
        (row.row_id, row.column_name): row.original_value for row in result.collect()
    }
    row_ids = range(1, tables.count("encounters") + 1)
    assert_same_rows(
        [
            (cells[row_id, "patient_id"], cells[row_id, "encounter_id"])
            for row_id in row_ids
        ],
        tables.rows("SELECT patient_id::VARCHAR, encounter_id FROM encounters"),
    )


@parametrize_jobs(releases.release_per_facility)
def test_each_facility_has_its_own_ids_codes_and_folder(tables, result):
    expected = tables.arrow(releases_sql.UNSHIFTED_ENCOUNTERS_PER_FACILITY)
    actual = result.toArrow()
    assert_shifted(actual.drop_columns("row_id"), expected, STAY_DATE_COLUMNS, 15)

    ids_per_facility = (
        actual.group_by("facility")
        .aggregate([("row_id", "list")])["row_id_list"]
        .to_pylist()
    )
    for row_ids in ids_per_facility:
        assert_numbered(row_ids)
    assert len({path.rpartition("/")[0] for path in result.inputFiles()}) == len(
        ids_per_facility
    )


@pytest.mark.parametrize(
    ("job", "sql", "unique"),
    [
        (
            custody.erase_withdrawn_patients,
            custody_sql.ENCOUNTERS_AFTER_ERASURE,
            "row_id",
        ),
        (custody.upsert_release, custody_sql.MERGED_ENCOUNTERS, "row_id"),
        (feeds.stream_upsert_release, feeds_sql.CURRENT_STAYS, "encounter_code"),
    ],
    ids=["erase_withdrawn_patients", "upsert_release", "stream_upsert_release"],
)
def test_maintained_release_has_expected_rows_and_unique_ids(
    tables, result, job, sql, unique
):
    assert_same_table(result.drop(unique), tables.arrow(sql))
    ids = result.toArrow()[unique].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(value > 0 for value in ids)


@parametrize_jobs(custody.maintain_release_over_time)
def test_initial_codes_are_stable_and_new_values_get_new_codes(tables, result):
    rows, initial_codes = result.collect(), {}
    assert len({row.row_id for row in rows}) == len(rows)
    for entity in ("patient", "encounter"):
        code_col, original_col = f"{entity}_code", f"{entity}_original"
        pairs = {(row[code_col], row[original_col]) for row in rows}
        assert all(
            len(set(values)) == len(pairs) for values in zip(*pairs, strict=True)
        )
        max_initial_code = len(
            tables.rows(f"SELECT DISTINCT {entity}_id FROM encounters")
        )
        initial_codes[code_col] = F.when(
            F.col(code_col) <= max_initial_code, F.col(code_col)
        )
    expected = tables.arrow(custody_sql.MAINTAINED_ENCOUNTERS)
    assert_same_table(result.drop("row_id").withColumns(initial_codes), expected)


@parametrize_jobs(feeds.stream_assign_stable_codes)
def test_streamed_patients_get_consecutive_codes(tables, result):
    assert_same_table(
        result.drop("patient_code"), tables.arrow(feeds_sql.RESULTS_PER_PATIENT)
    )
    assert_numbered([row.patient_code for row in result.collect()])


@parametrize_jobs(rules.draw_day_offsets)
def test_sampled_offsets_match_expected_distribution(tables, result):
    histogram = result.orderBy("offset_days").collect()
    total = tables.count("encounters")
    assert [row.offset_days for row in histogram] == list(range(-15, 16))
    assert sum(row.row_count for row in histogram) == total
    for offset, expected, actual in histogram:
        assert expected == total / (60 if abs(offset) == 15 else 30)
        assert abs(actual - expected) <= 3 + 6 * math.sqrt(expected)
