"""Tests for config validation, batch runs and the CLI."""

import pytest
from pyspark.sql import functions as F

from cloakroom import (
    DeidConfigError,
    DeidSpec,
    JobConfig,
    cli,
    deidentify_table,
    read_table,
)
from cloakroom.jobs.catalogue import get_all_jobs
from cloakroom.jobs.rules import draw_claim_offsets
from cloakroom.operators.joins import union_all
from cloakroom.plans.batch import run_configs
from cloakroom.plans.config import (
    BUCKETED,
    INPUT,
    MAPPING,
    MASKED,
    OUTPUT,
    REMOVED,
    SHIFT_RANGE,
    SHIFTED,
)
from cloakroom.sources.sandbox import Sandbox
from cloakroom.sources.tables import append_table
from tests import sample
from tests.support import assert_same_rows

INVALID_WIDTHS = ("x", "2.5", "-0", " 5", "5\n", None, "9" * 19)

# Field overrides for a valid config, with the expected error code. {db} is the tables' database.
INVALID_FIELD_CASES = [
    ({"notes": "x"}, "UNKNOWN_FIELD"),
    ({INPUT: None}, "INPUT_REQUIRED"),
    ({REMOVED: "race"}, "FIELD_TYPE"),
    ({SHIFT_RANGE: [0, 10**10]}, "RANGE_SIZE"),
    ({SHIFT_RANGE: [1.5, 2.5]}, "FIELD_TYPE"),
    ({OUTPUT: "out"}, "TABLE_NAME"),
    ({MAPPING: "a.b.c.d", SHIFT_RANGE: [1]}, "TABLE_NAME"),
    ({SHIFT_RANGE: [1]}, "RANGE_LENGTH"),
    ({SHIFT_RANGE: [1, 2, 3]}, "RANGE_LENGTH"),
    ({BUCKETED: ["age"]}, "BUCKET_PAIRS"),
    *[({BUCKETED: ["age", width]}, "BUCKET_WIDTH") for width in INVALID_WIDTHS],
    ({REMOVED: ["race", "age"]}, "DUPLICATE_COLUMN"),
    ({BUCKETED: ["age", "5", "age", "5"]}, "DUPLICATE_COLUMN"),
    ({OUTPUT: "Spark_Catalog.{db}.INPUT"}, "TABLE_CLASH"),
    ({MAPPING: "{db}.faulty"}, "TABLE_CLASH"),
    ({INPUT: "{db}.nothing"}, "INPUT_NOT_FOUND"),
    ({INPUT: "elsewhere.{db}.input"}, "INPUT_NOT_FOUND"),
    # Simulated SQL injection through a table name.
    ({INPUT: "{db}.input` WHERE 1 = 1; --"}, "INPUT_NOT_FOUND"),
    ({INPUT: "{db}.numbered"}, "RESERVED_COLUMN"),
    ({MASKED: ["ssn"], SHIFTED: ["drg"]}, "UNKNOWN_COLUMN"),
    ({MASKED: ["Patient_ID"]}, "UNKNOWN_COLUMN"),
    ({BUCKETED: ["", "5", None, "5"]}, "UNKNOWN_COLUMN"),
    ({SHIFTED: ["drg"]}, "SHIFT_TYPE"),
    ({BUCKETED: ["last_updated_date", "7"]}, "BUCKET_TYPE"),
    ({INPUT: "{db}.nested", MASKED: ["tags"]}, "MASK_TYPE"),
    ({OUTPUT: "no_such_database.out"}, "DATABASE_NOT_FOUND"),
]


@pytest.fixture(scope="module")
def published(spark):
    sandbox = Sandbox(spark)
    deidentify_table(spark, sample.write_job_input_and_config(sandbox))
    sandbox.store(
        "numbered", sample.create_encounters_df(spark).withColumn("ROW_ID", F.lit(1))
    )
    sandbox.store(
        "nested", sample.create_encounters_df(spark).withColumn("tags", F.lit(["a"]))
    )
    return sandbox


def assert_config_rejected(sandbox, config_table, error_code):
    def list_table_files():
        return [
            sorted(sandbox.read(name).inputFiles())
            for name in ("input", "output", "mapping")
        ]

    files_before = list_table_files()
    with pytest.raises(DeidConfigError) as exc_info:
        deidentify_table(sandbox.spark, config_table)
    assert exc_info.value.code == error_code
    assert list_table_files() == files_before


@pytest.mark.parametrize(("fields", "code"), INVALID_FIELD_CASES)
def test_invalid_field_is_rejected_before_any_write(published, fields, code):
    overrides = {
        name: F.lit(
            value.format(db=published.database) if isinstance(value, str) else value
        )
        for name, value in fields.items()
    }
    config_table = published.store(
        "faulty", published.read("config").withColumns(overrides)
    )
    assert_config_rejected(published, config_table, code)


@pytest.mark.parametrize(
    ("change", "code"),
    [
        (lambda config_df: config_df.drop(INPUT), "INPUT_REQUIRED"),
        (lambda config_df: config_df.limit(0), "CONFIG_ROWS"),
        (lambda config_df: config_df.union(config_df), "CONFIG_ROWS"),
    ],
)
def test_malformed_config_table_is_rejected(published, change, code):
    assert_config_rejected(
        published, published.store("faulty", change(published.read("config"))), code
    )


@pytest.mark.parametrize(
    ("name", "code"),
    [
        ("config", "CONFIG_NAME"),
        ("a.b.c.d", "CONFIG_NAME"),
        ("raw.nothing", "CONFIG_NOT_FOUND"),
    ],
)
def test_invalid_or_unknown_config_name_is_rejected(published, name, code):
    assert_config_rejected(published, name, code)


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"masked": "id"}, "FIELD_TYPE"),
        ({"shift_range": (1,)}, "RANGE_LENGTH"),
        ({"bucketed": {"age": 0}}, "BUCKET_WIDTH.*age"),
        ({"bucketed": {"age": 2.5}}, "BUCKET_WIDTH.*age"),
        ({"masked": ["id"], "removed": ["id"]}, "DUPLICATE_COLUMN.*id"),
    ],
)
def test_deid_spec_constructor_validates_fields(fields, message):
    with pytest.raises(DeidConfigError, match=message):
        DeidSpec(**fields)


def create_labelled_configs_df(sandbox, **jobs):
    return union_all(
        JobConfig(
            sandbox.name(source),
            sandbox.name(label),
            sandbox.name(f"{label}_map"),
            spec,
        )
        .to_table(sandbox.spark)
        .withColumn("config_name", F.lit(label))
        for label, (source, spec) in jobs.items()
    )


def test_batch_isolates_failures_and_runs_configs_in_dependency_order(spark, sandbox):
    sandbox.store("input", sample.create_encounters_df(spark))
    spark.sql(
        f"CREATE VIEW {sandbox.name('broken')} AS SELECT 1 / id AS ratio FROM range(2)"
    )
    configs_df = create_labelled_configs_df(
        sandbox,
        a=("broken", DeidSpec()),
        b=("input", DeidSpec(masked=["ssn"])),
        c=("input", DeidSpec(masked=["patient_id", "facility"])),
        d=("c", DeidSpec()),
    )
    assert_same_rows(
        run_configs(configs_df, "config_name"),
        [
            ("a", "failed", None, 0, 0, 0),
            ("b", "rejected", "UNKNOWN_COLUMN", 0, 0, 0),
            ("c", "written", None, 5, 10, 7),
            ("d", "rejected", "RESERVED_COLUMN", 0, 0, 0),
        ],
    )
    table_names = {table.name for table in spark.catalog.listTables(sandbox.database)}
    assert table_names == {"input", "broken", "c", "c_map"}


def test_cli_check_run_audit_and_reconcile(spark, sandbox, tmp_path, capsys):
    config_table = sample.write_job_input_and_config(sandbox)
    assert cli.main(["check", config_table]) == cli.SUCCESS
    assert "none    last_updated_date" in capsys.readouterr().out
    assert cli.main(["audit", config_table]) == cli.REFUSED

    seed_file = tmp_path / "seed"
    # Dummy secret for testing.
    seed_file.write_text("correct horse\n")
    seeded_run_args = [
        "run",
        config_table,
        "--order-by",
        "drg",
        "--seed-file",
        str(seed_file),
    ]
    outputs = []
    for _ in range(2):
        assert cli.main(seeded_run_args) == cli.SUCCESS
        outputs.append(sorted(read_table(spark, sandbox.name("output")).collect()))
    assert outputs[0] == outputs[1]
    assert cli.main(["audit", config_table]) == cli.SUCCESS
    assert cli.main(["reconcile", config_table]) == cli.SUCCESS

    append_table(sandbox.read("mapping").filter("row_id = 1"), sandbox.name("mapping"))
    assert cli.main(["audit", config_table]) == cli.FINDINGS
    assert "patient_id repeated 1" in capsys.readouterr().out


def test_cli_reports_batch_results_and_config_errors(spark, sandbox, capsys):
    sandbox.store("input", sample.create_encounters_df(spark))
    configs_df = create_labelled_configs_df(
        sandbox, a=("input", DeidSpec()), b=("nothing", DeidSpec())
    )
    assert cli.main(["batch", sandbox.store("configs", configs_df)]) == cli.FINDINGS
    assert cli.main(["run", "config"]) == cli.REFUSED
    captured = capsys.readouterr()
    assert captured.out == "a written 5 rows\nb rejected INPUT_NOT_FOUND\n"
    assert captured.err.startswith("CONFIG_NAME")


def test_cli_runs_hospital_job_with_given_seed(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "offsets")
    # Dummy secret for testing.
    (tmp_path / "seed").write_text("battery staple")
    options = ["--seed-file", str(tmp_path / "seed"), "--output", output_dir]
    assert (
        cli.main(["hospital", "draw_claim_offsets", data_dir, *options]) == cli.SUCCESS
    )
    expected_df = draw_claim_offsets(spark, data_dir, "battery staple")
    assert_same_rows(spark.read.parquet(output_dir), expected_df)


def test_cli_lists_all_jobs_and_rejects_empty_seed(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["hospital", "--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
    (tmp_path / "seed").write_text("\n")
    with pytest.raises(SystemExit):
        cli.main(["run", "admin.config", "--seed-file", str(tmp_path / "seed")])
    assert "is empty" in capsys.readouterr().err
