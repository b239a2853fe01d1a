"""Check that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from cloakroom.jobs import risk, risk_sql
from tests.support import collect_rows, parametrize_jobs


@parametrize_jobs(risk.estimate_code_counts)
def test_code_counts_are_within_five_percent(tables, result):
    exact_counts = {row[:3]: row[3:] for row in tables.rows(risk_sql.EXACT_CODE_COUNTS)}
    estimates = collect_rows(result)
    assert len(estimates) == len(exact_counts)
    for *key, row_count, estimate in estimates:
        expected_rows, code_count = exact_counts[tuple(key)]
        assert row_count == expected_rows
        assert abs(estimate - code_count) <= max(2, 0.05 * code_count)


@parametrize_jobs(risk.approximate_bucket_edges)
def test_bucket_edges_are_values_near_their_percentiles(tables, result):
    edges = result.orderBy("pct").collect()
    source_tables = {
        "age": "encounters",
        "cost_encounter": "encounters",
        "result_value": "lab_results",
    }
    for name, table in source_tables.items():
        finite_rows = tables.rows(
            f"SELECT {name} FROM {table} WHERE isfinite({name}::DOUBLE)"
        )
        values = sorted(value for (value,) in finite_rows)
        column_edges = [row for row in edges if row.column_name == name]
        assert [row.pct for row in column_edges] == [1, 5, 25, 50, 75, 95, 99]
        assert {row.value_count for row in column_edges} == {len(values)}
        if not values:
            assert {row.edge for row in column_edges} == {None}
            continue
        assert [row.edge for row in column_edges] == sorted(
            row.edge for row in column_edges
        )
        for row in column_edges:
            lower_rank = bisect_left(values, row.edge)
            upper_rank = bisect_right(values, row.edge)
            assert lower_rank < upper_rank
            assert lower_rank <= (row.pct / 100 + 0.002) * len(values) + 1
            assert upper_rank >= (row.pct / 100 - 0.002) * len(values) - 1


@parametrize_jobs(risk.frequent_identifiers)
def test_frequent_identifiers_include_heavy_hitters_and_exclude_rare_values(
    tables, result
):
    estimates = {row[:3]: row[3] for row in collect_rows(result)}
    exact_counts = {row[:3]: row[3:] for row in tables.rows(risk_sql.IDENTIFIER_COUNTS)}
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        count, total = exact_counts[key]
        assert count >= 0.0025 * total
        assert abs(estimate - count) <= 0.0025 * total
