"""Command-line interface. Uses the catalog and cluster from the Spark configuration."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cloakroom.custody import reconciliation
from cloakroom.custody.audit import audit_release
from cloakroom.errors import DeidConfigError, IncompleteReleaseError
from cloakroom.jobs.catalogue import get_all_jobs, get_job_summary
from cloakroom.plans.batch import run_configs
from cloakroom.plans.job import load_validated_input, deidentify_table, load_job
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release
from cloakroom.session import build_session
from cloakroom.sources.tables import read_table
from cloakroom.staging import staging_scope

SUCCESS, FINDINGS, REFUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return arguments.command(spark, arguments)
    except (DeidConfigError, IncompleteReleaseError) as error:
        print(error, file=sys.stderr)
        return REFUSED


def check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check a config and list the rule of every input column, without reading or writing rows."""
    job = load_job(spark, arguments.config_table)
    for name in load_validated_input(spark, job).columns:
        print(f"{job.spec.rule_of(name):<8}{name}")
    return SUCCESS


def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """De-identify the table that a config names."""
    published = deidentify_table(
        spark, arguments.config_table, arguments.order_by, arguments.seed
    )
    print(f"wrote {published.output().count()} rows to {published.output_name}")
    return SUCCESS


def audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Count the cells in which a config's output and mapping disagree."""
    job = load_job(spark, arguments.config_table)
    if not job.spec.masked:
        return SUCCESS
    release = PublishedRelease(spark, job.output_name, job.mapping_name).read()
    findings_df = (
        audit_release(release, job.spec.masked)
        .groupBy("column_name", "finding")
        .count()
    )
    rows = sorted(findings_df.collect())
    for row in rows:
        print(*row)
    return FINDINGS if rows else SUCCESS


def reconcile(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the checks in which a config's fresh release differs from its input."""
    job = load_job(spark, arguments.config_table)
    published = PublishedRelease(spark, job.output_name, job.mapping_name)
    release = published.read() if job.spec.masked else Release(published.output(), None)
    checks_df = reconciliation.reconcile(
        load_validated_input(spark, job), release, job.spec
    )
    failed_checks = (
        checks_df.filter("NOT passed").sort("check_name", "column_name").collect()
    )
    for row in failed_checks:
        print(row.check_name, row.column_name or "")
    return FINDINGS if failed_checks else SUCCESS


def batch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run every row of a table of configs."""
    rows = sorted(
        run_configs(
            read_table(spark, arguments.config_table), arguments.label
        ).collect()
    )
    for row in rows:
        print(
            row[arguments.label],
            row.status,
            row.error_code or f"{row.output_rows} rows",
        )
    return SUCCESS if all(row.status == "written" for row in rows) else FINDINGS


def hospital(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of the hospital's tables."""
    options = {} if arguments.seed is None else {"seed": arguments.seed}
    with staging_scope():
        result_df = arguments.job(spark, arguments.data_dir, **options)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show()
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cloakroom", description="De-identify Spark tables."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (check, run, audit, reconcile, batch, hospital):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command, seed=None)
        if command is not hospital:
            parsers[command].add_argument("config_table", help="database.table")
    parsers[run].add_argument(
        "--order-by", nargs="+", help="columns by which row ids ascend"
    )
    _add_seed_option(parsers[run])
    parsers[batch].add_argument(
        "--label", default="config_name", help="the column of config names"
    )
    _add_job_subparsers(parsers[hospital])
    return parser


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=get_job_summary(job).replace("%", "%%"), description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the tables as <name>.parquet"
        )
        job_parser.add_argument(
            "--output", help="a new folder for the result; without it, rows are shown"
        )
        if "seed" in inspect.signature(job).parameters:
            _add_seed_option(job_parser)


def _add_seed_option(parser: argparse.ArgumentParser) -> None:
    """Add ``--seed-file``. A file is used because other users can see command-line arguments."""
    parser.add_argument(
        "--seed-file",
        dest="seed",
        type=_read_seed,
        metavar="FILE",
        help="holds the secret seed",
    )


def _read_seed(path: str) -> str:
    try:
        seed = Path(path).read_text().strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(error) from error
    if not seed:
        raise argparse.ArgumentTypeError(f"{path} is empty")
    return seed
