"""Evaluate the models on held-out rows against simple baselines."""

import json
import math
from statistics import fmean

import pytest
from pyspark.sql.types import StructType

from cloakroom import DeidSpec
from cloakroom.jobs import models, models_sql
from cloakroom.jobs.hospital import load_table
from cloakroom.plans.config import CONFIG_SCHEMA, JobConfig, resolve_configs
from tests.support import assert_same_rows, collect_rows, parametrize_jobs, table


@pytest.fixture(autouse=True)
def needs_rows(tables):
    if not tables.count("encounters"):
        pytest.skip("accuracy cannot be measured without rows")


@parametrize_jobs(models.infer_removed_column)
def test_race_accuracy_is_comparable_to_facility_baseline(tables, result):
    predictions = collect_rows(result)
    baseline_rows = tables.rows(models_sql.RACES_WITH_FACILITY_BASELINE)
    assert_same_rows(
        [row[:5] for row in predictions], [row[:5] for row in baseline_rows]
    )

    accuracy, baseline = (
        fmean(row[4] == row[5] for row in rows) for rows in (predictions, baseline_rows)
    )
    print(f"accuracy {accuracy:.3f}, by facility {baseline:.3f}")
    assert accuracy >= baseline - 0.05
    training_labels = tables.rows(
        "SELECT DISTINCT race FROM encounters WHERE year(admission_date) < 2024"
    )
    assert {row[5:] for row in predictions} <= set(training_labels) - {(None,)}
    assert len({(repr(row[:4]), row[5]) for row in predictions}) == len(
        {repr(row[:4]) for row in predictions}
    )


@parametrize_jobs(models.cost_model_on_release)
def test_both_cost_models_beat_diagnosis_mean_baseline(tables, result):
    predictions = collect_rows(result)
    baseline_rows = tables.rows(models_sql.COSTS_WITH_DIAGNOSIS_BASELINE)
    assert_same_rows(
        [row[:4] for row in predictions], [row[:4] for row in baseline_rows]
    )

    baseline_mae = fmean(abs(row[4] - row[3]) for row in baseline_rows)
    for col_index in (4, 5):
        assert all(math.isfinite(row[col_index]) for row in predictions)
        mae = fmean(abs(row[col_index] - row[3]) for row in predictions)
        print(f"mean error {mae:.0f}, by diagnosis {baseline_mae:.0f}")
        assert mae <= baseline_mae


@parametrize_jobs(models.learned_record_linkage)
def test_learned_linkage_is_no_worse_than_nearest_age_baseline(tables, result):
    predictions = collect_rows(result)
    records = {
        row[0]: row[1:]
        for row in tables.rows(models_sql.RECORDS_WITH_NEAREST_AGE_BASELINE)
    }
    assert sorted(row[0] for row in predictions) == sorted(records)
    for record_id, predicted_code, true_code in predictions:
        assert true_code == records[record_id][0]
        assert predicted_code in records[record_id][1]

    correct_count = sum(
        label is not None and predicted == label for _, predicted, label in predictions
    )
    baseline = sum(probability for *_, probability in records.values())
    print(f"{correct_count} right, by nearest age {baseline:.1f}")
    assert correct_count >= baseline - 2


@parametrize_jobs(models.suggest_column_rules)
def test_draft_config_is_valid_and_matches_suggestions(spark, tables, result):
    suggestions = sorted(result.collect())
    forms_df = load_table(spark, tables.path, "intake_forms")
    assert [row.column_name for row in suggestions] == forms_df.columns

    draft = json.loads(suggestions[0].draft_config)
    config_df = table(
        spark, CONFIG_SCHEMA, [[draft[name] for name in CONFIG_SCHEMA.names]]
    )
    spec = JobConfig.from_resolved(resolve_configs(config_df).first()).spec
    spec.check(forms_df.schema)
    assert all(spec.rule_of(row.column_name) == row.rule_name for row in suggestions)
    assert {
        "patient_id",
        *[name for name in forms_df.columns if "ref_" in name],
    } <= set(spec.masked)
    assert set(spec.bucketed) == {
        name for name in forms_df.columns if name.startswith("measure_")
    }
    assert set(spec.shifted) == {
        name for name in forms_df.columns if name.startswith("date_")
    }
    assert spec.shift_range[0] < spec.shift_range[1]


@parametrize_jobs(models.draft_catalog_configs)
def test_every_unconfigured_table_gets_a_valid_draft(tables, result):
    unconfigured_tables = tables.rows(
        """SELECT table_id, string_agg('`' || column_name || '` ' || data_type, ', ')
           FROM catalog_columns ANTI JOIN approved_configs USING (table_id) GROUP BY 1 ORDER BY 1"""
    )
    drafts = sorted(result.collect())
    assert [draft.table_id for draft in drafts] == [
        table_id for table_id, _ in unconfigured_tables
    ]
    for draft, (_, schema_ddl) in zip(drafts, unconfigured_tables, strict=True):
        _, masked, shifted, shift_range, removed, buckets, _ = draft
        widths = dict(zip(buckets[::2], map(int, buckets[1::2]), strict=True))
        spec = DeidSpec(masked, shifted, tuple(shift_range or (0, 0)), removed, widths)
        spec.check(StructType.fromDDL(schema_ddl))
        assert bool(shifted) == (spec.shift_range[0] < spec.shift_range[1])


@parametrize_jobs(models.find_unprotected_columns)
def test_flags_only_a_minority_of_unchanged_columns(tables, result):
    unchanged = {
        row[:3] for row in tables.rows(models_sql.APPROVED_RULES) if row[4] == "none"
    }
    findings = collect_rows(result)
    assert 0 < len(findings) < len(unchanged) / 3
    assert len({row[:3] for row in findings} & unchanged) == len(findings)
    assert all(
        rule != "none" and 0.9 <= confidence <= 1 for *_, rule, confidence in findings
    )
