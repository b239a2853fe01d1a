"""Check jobs that cannot be expressed in SQL against pure Python reference implementations."""

from cloakroom.jobs import anonymity, anonymity_sql
from cloakroom.jobs.hospital_sql import BUCKETED_AGE
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, parametrize_jobs


@parametrize_jobs(anonymity.suppress_until_stable)
def test_suppress_until_stable(tables, result):
    rows = tables.rows(f"SELECT facility, drg, {BUCKETED_AGE} FROM encounters")
    assert_same_rows(result, brute_force.k_anonymize_by_suppression(rows, k=5))


@parametrize_jobs(anonymity.split_into_ranges)
def test_split_into_ranges(tables, result):
    rows = tables.rows("""
        SELECT facility, age, admission_date, cost_encounter FROM encounters
        WHERE age IS NOT NULL AND admission_date IS NOT NULL AND isfinite(cost_encounter)
    """)
    assert_same_rows(result, brute_force.compute_mondrian_ranges(rows, k=5))


@parametrize_jobs(anonymity.protect_table_margins)
def test_protect_table_margins(tables, result):
    counts = {
        row[:4]: row[4] for row in tables.rows(anonymity_sql.UNPROTECTED_STAY_COUNTS)
    }
    published = collect_rows(result)
    suppressed = {row[:4] for row in published if row[5]}
    small_cells = {cell for cell, count in counts.items() if count < 5}

    expected = [
        (*c, None if c in suppressed else count, c in suppressed)
        for c, count in counts.items()
    ]
    assert_same_rows(published, expected)
    assert small_cells <= suppressed
    assert not small_cells & brute_force.find_derivable_cells(counts, suppressed)
    districts, drgs = ({cell[axis] for cell in small_cells} for axis in (0, 1))
    assert len(suppressed - small_cells) <= len(drgs) + 6 * len(districts)
