"""End-to-end job tests, from a config table to the output and mapping tables."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cloakroom import (
    DeidConfigError,
    DeidSpec,
    IncompleteReleaseError,
    JobConfig,
    Release,
    deidentify,
    deidentify_table,
    read_table,
    run_job,
)
from cloakroom.custody.audit import audit_release
from cloakroom.jobs.hospital import IDENTIFIERS, STANDARD_RULES, store_config
from cloakroom.plans import config
from cloakroom.plans.job import load_job, prepare_job
from cloakroom.sources import tables
from cloakroom.staging import stage
from tests import sample
from tests.support import (
    SMALL_LIMITS,
    assert_numbered,
    assert_same_rows,
    get_input_dirs,
    get_executed_plan,
    collect_rows,
    settings,
    get_staging_dirs,
    table,
    get_table_names,
)


def test_applies_all_rules_to_sample_encounters(spark, sandbox, any_limits):
    output, mapping = deidentify_table(
        spark, sample.write_job_input_and_config(sandbox)
    ).read()
    assert ", ".join(map(" ".join, output.dtypes)) == (
        "row_id bigint, patient_id bigint, encounter_id bigint, facility bigint,"
        " admission_date date, discharge_date date, last_updated_date date,"
        " drg bigint, race bigint, age double, cost_encounter double"
    )
    stay_days = F.datediff("discharge_date", "admission_date")
    assert_same_rows(
        output.select("drg", *IDENTIFIERS, "race", "age", "cost_encounter", stay_days),
        [
            (175, 4, 3, None, 10.0, 1000.0, 8),
            (1829, 2, 5, None, 70.0, 1000.0, 1),
            (1273, 1, 2, None, 60.0, 2000.0, 4),
            (1906, 1, 1, None, 100.0, 8000.0, 6),
            (2189, 3, 4, None, 80.0, 19000.0, 3),
        ],
    )
    output_by_drg = {row.drg: row for row in output.collect()}
    assert_numbered([row.row_id for row in output_by_drg.values()])
    expected_mapping = []
    for original in sample.create_encounters_df(spark).collect():
        row = output_by_drg[original.drg]
        assert abs((row.admission_date - original.admission_date).days) <= 15
        assert row.facility == original.facility
        assert row.last_updated_date == original.last_updated_date
        expected_mapping += [
            (row.row_id, name, str(original[name]), str(row[name]))
            for name in IDENTIFIERS
        ]
    assert_same_rows(mapping, expected_mapping)


def test_empty_input_writes_empty_tables_with_all_columns(spark, sandbox):
    output, mapping = deidentify_table(
        spark, sample.write_job_input_and_config(sandbox, rows=[])
    ).read()
    assert (output.count(), len(output.columns)) == (0, 11)
    assert (mapping.count(), len(mapping.columns)) == (0, 4)


def test_input_only_config_copies_input_to_default_output_table(spark, sandbox):
    input_table = sandbox.store("input", sample.create_encounters_df(spark))
    minimal_config_df = table(spark, f"{config.INPUT} string", [[input_table]])
    deidentify_table(spark, sandbox.store("config", minimal_config_df))
    assert_same_rows(
        read_table(spark, f"{input_table}_deid").drop("row_id"), sample.ROWS
    )
    assert not tables.table_exists(spark, f"{input_table}_deid_mapping")


def test_accepts_config_defined_with_sql_literals(spark, sandbox):
    input_table = sandbox.store("input", sample.create_encounters_df(spark))
    spark.sql(f"""
        CREATE VIEW {sandbox.name("config")} AS
        SELECT 'spark_catalog.{input_table}' AS {config.INPUT}, NULL AS {config.OUTPUT},
               array('', NULL, 'patient_id') AS {config.MASKED}, array() AS {config.REMOVED},
               array('admission_date') AS {config.SHIFTED}, array(2, 2) AS {config.SHIFT_RANGE}
    """)
    output, mapping = deidentify_table(spark, sandbox.name("config")).read()
    row = output.filter("drg = 175").first()
    assert (row.patient_id, row.encounter_id) == (4, "G902")
    assert row.admission_date == date(2022, 12, 26)
    assert (
        mapping.count() == read_table(spark, f"{input_table}_deid_mapping").count() == 5
    )


def test_rerun_overwrites_output_and_mapping(spark, sandbox):
    deidentify_table(spark, sample.write_job_input_and_config(sandbox))
    rerun_config = sample.write_job_input_and_config(sandbox, rows=sample.ROWS[:1] * 3)
    output, mapping = deidentify_table(spark, rerun_config).read()
    assert_same_rows(
        output.select("row_id", *IDENTIFIERS), [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    )
    assert mapping.count() == 6


def test_rerun_without_masking_keeps_stale_mapping_and_warns(spark, sandbox, caplog):
    deidentify_table(spark, sample.write_job_input_and_config(sandbox))
    mapping_files = sandbox.read("mapping").inputFiles()
    no_masking_config = sample.write_job_input_and_config(
        sandbox, DeidSpec(removed=IDENTIFIERS)
    )
    with caplog.at_level(logging.WARNING):
        published = deidentify_table(spark, no_masking_config)
    assert sandbox.read("mapping").inputFiles() == mapping_files
    assert "left as it is" in caplog.text
    with pytest.raises(IncompleteReleaseError):
        published.read()


def test_interrupted_publish_leaves_no_staged_input_and_rerun_recovers(spark, sandbox):
    config_table = sample.write_job_input_and_config(sandbox)
    published = deidentify_table(spark, config_table)
    unrelated_staged_df = stage(spark.range(3))
    staging_dirs = get_staging_dirs(spark)
    table_names = get_table_names(sandbox)

    publish_steps = prepare_job(spark, load_job(spark, config_table)).switch_steps()
    assert next(publish_steps) == published.mapping_name
    assert get_staging_dirs(spark) == staging_dirs
    assert [name.split("__")[0] for name in get_table_names(sandbox) - table_names] == [
        "output"
    ]
    with pytest.raises(IncompleteReleaseError):
        published.read()

    deidentify_table(spark, config_table)
    assert audit_release(published.read(), IDENTIFIERS).isEmpty()
    assert (get_staging_dirs(spark), get_table_names(sandbox)) == (
        staging_dirs,
        table_names,
    )
    assert unrelated_staged_df.count() == 3


@pytest.mark.parametrize("failing", Release._fields)
def test_failed_write_preserves_previous_release_and_cleans_up(spark, sandbox, failing):
    def inject_failure(release):
        row_check = F.assert_true(F.col("row_id") < 2, "made-up failure").isNull()
        return release._replace(
            **{failing: getattr(release, failing).filter(row_check)}
        )

    published = deidentify_table(spark, sample.write_job_input_and_config(sandbox))
    rows_before = [collect_rows(df) for df in published.read()]
    staging_dirs = get_staging_dirs(spark)
    table_names = get_table_names(sandbox)
    with pytest.raises(Exception, match="made-up"):
        deidentify_table(
            spark,
            sample.write_job_input_and_config(sandbox, rows=sample.ROWS[:3]),
            guard=inject_failure,
        )
    for df, rows in zip(published.read(), rows_before, strict=True):
        assert_same_rows(df, rows)
    assert (get_staging_dirs(spark), get_table_names(sandbox)) == (
        staging_dirs,
        table_names,
    )


def test_nondeterministic_view_gets_consecutive_codes(spark, sandbox):
    view = sandbox.name("changing")
    uuid_expr = "reflect('java.util.UUID', 'randomUUID')"
    spark.sql(f"CREATE VIEW {view} AS SELECT {uuid_expr} AS person FROM range(50)")
    release = deidentify_table(
        spark, store_config(sandbox, view, DeidSpec(["person"]))
    ).read()
    mapping_rows = release.mapping.orderBy("original_value").collect()
    assert [int(row.de_id_value) for row in mapping_rows] == list(range(1, 51))
    assert audit_release(release, ["person"]).isEmpty()


def test_seed_alone_makes_date_shifts_deterministic_across_limits(spark):
    encounters_df = sample.create_encounters_df(spark, sample.ROWS * 4)
    expected = collect_rows(deidentify(encounters_df, STANDARD_RULES, seed=7).output)
    with settings(spark, SMALL_LIMITS):
        assert_same_rows(
            deidentify(encounters_df.repartition(5), STANDARD_RULES, seed=7).output,
            expected,
        )


def test_shift_range_is_rejected_only_if_it_overflows_column_type(spark, sandbox):
    dates_df = table(spark, "day date", [[date(2024, 1, 1)]] * 20)
    input_table = sandbox.store(
        "input", dates_df.withColumn("seen", F.col("day").cast("timestamp"))
    )
    spec = DeidSpec(shifted=["day", "seen"], shift_range=(0, 4_000_000))
    output = deidentify_table(spark, store_config(sandbox, input_table, spec)).output()
    assert (
        output.filter("datediff(day, DATE '2024-01-01') BETWEEN 0 AND 4000000").count()
        == 20
    )

    schema = read_table(spark, input_table).schema
    DeidSpec(shifted=["day"], shift_range=(0, 10**9)).check(schema)
    with pytest.raises(DeidConfigError, match="RANGE_SIZE"):
        DeidSpec(shifted=["seen"], shift_range=(0, 10**9)).check(schema)


def test_handles_special_column_names_and_nested_types(spark, sandbox, any_limits):
    schema = (
        "`a b` string, `a.b` date, `select` int, `x``y` string, _code0 long, _value long,"
        " _offset map<string,int>, _origin array<int>, _address struct<s string>, _salt int"
    )
    row = ("z", date(2024, 1, 1), 14, "gone", 7, 8, {"k": 1}, [2, None], {"s": "t"}, 9)
    df = table(spark, schema, [row] * 10)
    spec = DeidSpec(
        ["a b", "_code0", "_value"], ["a.b"], (3, 3), ["x`y"], {"select": 10}
    )
    config_table = store_config(sandbox, sandbox.store("input", df), spec)
    output = deidentify_table(spark, config_table, order_by=["a.b"]).output()
    assert output.columns == ["row_id", *df.columns]
    expected = (1, date(2024, 1, 4), 10.0, None, 1, 1, {"k": 1}, [2, None], ("t",), 9)
    assert output.drop("row_id").collect() == [expected] * 10


def test_order_by_and_seed_make_release_independent_of_partitioning(
    spark, small_limits
):
    encounters_df = sample.create_encounters_df(spark, sample.ROWS * 4)
    first_release, second_release = (
        deidentify(
            encounters_df.repartition(num_partitions),
            STANDARD_RULES,
            encounters_df.columns,
            seed=7,
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(first_release.output, second_release.output)
    assert_same_rows(first_release.mapping, second_release.mapping)


def test_order_by_removed_column_uses_original_values_and_warns(spark, caplog):
    output = deidentify(
        sample.create_encounters_df(spark), STANDARD_RULES, order_by=["race"]
    ).output
    assert [row.drg for row in output.orderBy("row_id").collect()] == [
        1829,
        175,
        1906,
        1273,
        2189,
    ]
    assert "reveal the order" in caplog.text


def test_partitioned_releases_have_independent_offsets_and_are_overwritten_together(
    spark, sandbox, any_limits
):
    rows = [(site, n, date(2024, 1, 1)) for site in (None, 1, 2) for n in range(30)]
    spec = DeidSpec(masked=["person"], shifted=["day"], shift_range=(-50, 50))
    visits_df = table(spark, "site int, person int, day date", rows)
    job = JobConfig(
        sandbox.store("input", visits_df),
        sandbox.name("out"),
        sandbox.name("map"),
        spec,
    )

    release = run_job(spark, job, order_by=["person"], within=["site"]).read()
    output = release.output.orderBy("row_id").collect()
    assert all(row.row_id == row.person for row in output)
    assert (
        len(
            {
                tuple(row.day for row in output if row.site == site)
                for site in (None, 1, 2)
            }
        )
        == 3
    )
    assert audit_release(release, ["person"]).isEmpty()

    single_site_job = replace(
        job, input_name=sandbox.store("fewer", visits_df.filter("site = 2"))
    )
    for written_df in run_job(spark, single_site_job, within=["site"]).read():
        assert get_input_dirs(written_df) == {"site=2"}


def test_empty_string_and_null_share_a_partition_and_release(spark, sandbox):
    visits_df = table(spark, "site string, person int", [("", 5), (None, 6), ("a", 7)])
    table_names = (
        sandbox.store("input", visits_df),
        sandbox.name("out"),
        sandbox.name("map"),
    )
    job = JobConfig(*table_names, DeidSpec(masked=["person"]))
    output = run_job(spark, job, order_by=["person"], within=["site"]).output()
    assert_same_rows(output, [(1, 1, None), (2, 2, None), (1, 1, "a")])


def test_invalid_order_by_or_bucket_overflow_preserves_previous_release(spark, sandbox):
    schema = "person int, amount decimal(38,0)"
    spec = DeidSpec(["person"], bucketed={"amount": 10})
    input_table = sandbox.store("input", table(spark, schema, [(7, Decimal(14))]))
    config_table = store_config(sandbox, input_table, spec)
    published = deidentify_table(spark, config_table)

    with pytest.raises(DeidConfigError, match="UNKNOWN_COLUMN"):
        deidentify_table(spark, config_table, order_by=["day"])
    sandbox.store("input", table(spark, schema, [(8, Decimal("9" * 38))]))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        deidentify_table(spark, config_table)
    assert_same_rows(published.read().output, [(1, 1, Decimal(10))])


def test_rules_run_in_one_projection_without_python_udfs(spark, small_limits):
    plan = get_executed_plan(
        deidentify(sample.create_encounters_df(spark), STANDARD_RULES).output
    )
    assert not any(node in plan for node in ("Python", "Exchange", "Window", "Join"))
