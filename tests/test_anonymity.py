"""Edge-case tests for suppression, range generalization and other disclosure controls."""

import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cloakroom.anonymity.extremes import clip_outliers
from cloakroom.anonymity.free_text import redact_identifiers
from cloakroom.anonymity.margins import build_suppressed_crosstab
from cloakroom.anonymity.ranges import split_at_medians
from cloakroom.anonymity.suppression import find_stable_classes
from cloakroom.risk.classes import compute_t_closeness
from tests import brute_force
from tests.support import (
    FEW_EXAMPLES,
    INF,
    NAN,
    assert_same_rows,
    create_single_column_df,
    collect_rows,
    table,
    collect_values,
)

COUNTS = st.sampled_from([0, 0, 1, 1, 2, 4, 5, 9, 30])
GRIDS = st.lists(st.lists(COUNTS, min_size=4, max_size=4), min_size=1, max_size=6)


def test_suppression_cascades_through_long_chain(spark, any_limits):
    chained_rows = [(a, n // 2, (n + 1) // 2) for a in (None, 1) for n in range(24)]
    stable_rows = [(a, b, c) for a in (5, 6) for b in (5, 6) for c in (None, 6)]
    df = table(spark, "a int, b int, c int", chained_rows + stable_rows)
    classes = collect_rows(find_stable_classes(df, df.columns, known=2, k=2))
    assert_same_rows(
        classes, brute_force.k_anonymize_by_suppression(chained_rows + stable_rows, k=2)
    )
    assert sum(row[-1] for row in classes) == len(stable_rows)


def test_median_split_handles_ties_large_longs_and_unsplittable_group(
    spark, any_limits
):
    rng = random.Random(3)
    letters = "abcdefghijklmnop"
    random_rows = [
        (None, 2**60 + rng.randrange(4), rng.choice(letters)) for _ in range(200)
    ]
    skewed_rows = [(1, 99, "z")] * 100 + [(1, n, "a") for n in range(40)]
    rows = [*random_rows, *skewed_rows, (2, 0, "")]
    ranges_df = split_at_medians(
        table(spark, "g int, x long, y string", rows), ["g"], ["x", "y"], k=3
    )
    assert_same_rows(ranges_df, brute_force.compute_mondrian_ranges(rows, k=3))


@FEW_EXAMPLES
@given(grid=GRIDS)
@example(grid=[[1]])
@example(grid=[[1], [30]])
@example(grid=[[1, 30]])
@example(grid=[[1, 1, 9], [1, 1, 9], [9, 9, 9]])
@example(grid=[[2, 0], [0, 30]])
@example(grid=[[2, 2, 9, 9], [2, 2, 3, 9], [9, 9, 2, 2], [9, 9, 2, 2]])
def test_small_counts_cannot_be_derived_from_totals(spark, grid):
    rows = [
        (r, c)
        for r, line in enumerate(grid)
        for c, n in enumerate(line)
        for _ in range(n)
    ]
    df = table(spark, "r int, c int", rows)
    counts = {
        cell[:4]: cell[4]
        for cell in collect_rows(build_suppressed_crosstab(df, "r", "c", k=0))
    }
    suppressed_cells = {
        cell[:4]
        for cell in collect_rows(build_suppressed_crosstab(df, "r", "c", k=5))
        if cell[5]
    }
    small_cells = {cell for cell, count in counts.items() if count < 5}
    assert small_cells <= suppressed_cells - brute_force.find_derivable_cells(
        counts, suppressed_cells
    )
    assert small_cells or not suppressed_cells


def test_single_small_count_suppresses_few_inner_cells_and_no_totals(spark):
    rows = [
        (r, c) for r in range(8) for c in range(6) for _ in range(20 if r or c else 2)
    ]
    crosstab_df = build_suppressed_crosstab(
        table(spark, "r int, c int", rows), "r", "c", k=5
    )
    suppressed_cells = crosstab_df.filter("suppressed").collect()
    assert 4 <= len(suppressed_cells) <= 6
    assert not any(cell.all_r or cell.all_c for cell in suppressed_cells)


@pytest.mark.parametrize(
    ("values", "distances"),
    [
        ({"a": [3, 4, 5], "b": [6, 8, 11], "c": [7, 9, 10]}, [3 / 8, 1 / 6, 17 / 72]),
        ({"a": [1]}, [0]),
    ],
)
def test_t_closeness_matches_worked_examples(spark, values, distances):
    df = table(
        spark,
        "class string, v int",
        [(name, v) for name in values for v in values[name]],
    )
    actual_rows = compute_t_closeness(df, ["class"], "v").orderBy("class").collect()
    assert [row.distance for row in actual_rows] == pytest.approx(distances)


def test_clip_outliers_counts_distinct_people_not_rows(spark):
    outlier_rows = [(1, 900.0), (1, 901.0), (1, 902.0)]
    edge_case_rows = [
        (None, -50.0),
        (None, 5000.0),
        (5, INF),
        (5, -INF),
        (6, NAN),
        (6, None),
    ]
    rows = [*outlier_rows, (2, 10.0), (3, 20.0), (4, 30.0), *edge_case_rows]
    clipped_df = clip_outliers(
        table(spark, "person int, v double", rows), ["v"], "person", k=2
    )
    expected = [*[(1, 30.0)] * 3, (2, 20.0), (3, 20.0), (4, 30.0)]
    expected += [(None, 20.0), (None, 30.0), (5, 30.0), (5, 20.0), (6, NAN), (6, None)]
    assert_same_rows(clipped_df, expected)


def test_clip_outliers_excludes_sentinel_values_from_bounds(spark):
    ages_df = create_single_column_df(
        spark, "int", [-1, 150, 999] * 5 + [30] * 5 + [80] * 5 + [108]
    )
    clipped_df = clip_outliers(ages_df, ["v"], "n", k=5, valid={"v": (0, 110)})
    assert collect_values(clipped_df) == [None] * 15 + [30] * 5 + [80] * 6


@pytest.mark.parametrize("people", [0, 2, 4])
def test_clip_outliers_nulls_column_with_too_few_people_and_preserves_type(
    spark, people
):
    clipped_df = clip_outliers(
        create_single_column_df(spark, "long", range(people)), ["v"], "n", k=3
    )
    assert (clipped_df.dtypes[1], collect_values(clipped_df)) == (
        ("v", "bigint"),
        [None] * people,
    )


def test_redacts_only_whole_tokens_including_at_end_of_long_text(spark, any_limits):
    # The IDs and remarks are synthetic test data.
    padding = "lorem, " * 10_000
    expected_by_text = {
        "see 77,ss1\tand Ss1.": "see [person],[stay]\tand [stay].",
        "770 x77 é77ß1 SS": "770 x77 é[person]ß1 [stay]",
        padding + "12": padding + "[person]",
        "": "",
        None: None,
    }
    ids = [(77, "SS1"), (12, "12"), (None, "ss"), (3, " x77"), (4, None)]
    rows = [
        (n, *id_pair, text)
        for n, (id_pair, text) in enumerate(zip(ids, expected_by_text, strict=True))
    ]
    df = table(spark, "n int, person int, stay string, v string", rows * 2)
    redacted_df = redact_identifiers(df, "v", ["person", "stay"])
    assert_same_rows(
        redacted_df, [(*row[:3], expected_by_text[row[3]]) for row in rows * 2]
    )
