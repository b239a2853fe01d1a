"""Run a batch of submitted configs, publishing releases for valid ones and rejecting the rest."""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.errors import DeidConfigError
from cloakroom.plans.config import JobConfig, resolve_configs
from cloakroom.plans.job import run_job
from cloakroom.sources.tables import canonical_name, literal_table

logger = logging.getLogger(__name__)


class JobOutcome(NamedTuple):
    status: str
    error_code: str | None = None
    output_rows: int = 0
    mapping_rows: int = 0
    code_count: int = 0


_OUTCOME_SCHEMA = "status string, error_code string, output_rows long, mapping_rows long, code_count long"


class _SubmittedJob(NamedTuple):
    reads: str
    writes: set[str]
    outcome: Future


def run_configs(
    configs_df: DataFrame,
    label_col: str,
    transform_job: Callable[[JobConfig], JobConfig] = lambda job: job,
    concurrency: int = 4,
) -> DataFrame:
    """Run each config and return its ``JobOutcome``, keyed by ``label_col``.

    Counts come from the written tables. The status is ``written``, ``rejected`` (no table was
    modified) or ``failed`` (a runtime error; see the log). One config's failure does not stop the
    others. Up to ``concurrency`` jobs run in parallel, but if one job writes a table that another
    reads or writes, they run in label order. ``transform_job`` can override a job's table names,
    for example to test a batch in a sandbox.
    """
    spark = configs_df.sparkSession
    worker = inheritable_thread_target(spark)(_run_after_dependencies)
    submitted: list[_SubmittedJob] = []
    labels, rejected = [], []
    with ThreadPoolExecutor(concurrency) as pool:
        for row in (
            resolve_configs(configs_df, label_col).orderBy(label_col).toLocalIterator()
        ):
            try:
                job = transform_job(JobConfig.from_resolved(row))
            except DeidConfigError as error:
                rejected.append((row[label_col], *_rejected_outcome(error)))
                continue
            reads = canonical_name(spark, job.input_name)
            writes = {
                canonical_name(spark, name)
                for name in (job.output_name, job.mapping_name)
            }
            blockers = [
                other.outcome
                for other in submitted
                if other.reads in writes or other.writes & {reads, *writes}
            ]
            labels.append(row[label_col])
            submitted.append(
                _SubmittedJob(reads, writes, pool.submit(worker, blockers, spark, job))
            )
    completed = [
        (label, *job.outcome.result())
        for label, job in zip(labels, submitted, strict=True)
    ]
    return literal_table(
        spark, completed + rejected, f"{label_col} string, {_OUTCOME_SCHEMA}"
    )


def _run_after_dependencies(
    blockers: list[Future], spark: SparkSession, job: JobConfig
) -> JobOutcome:
    wait(blockers)
    try:
        published = run_job(spark, job)
    except DeidConfigError as error:
        return _rejected_outcome(error)
    except Exception:
        logger.exception("the job for %s failed", job.output_name)
        return JobOutcome("failed")
    outcome = JobOutcome("written", output_rows=published.output().count())
    if not job.spec.masked:
        return outcome
    # Newly assigned codes are consecutive, so a column's max code equals its distinct code count.
    column_stats = (
        published.read()
        .mapping.groupBy("column_name")
        .agg(
            F.count("*").alias("cells"),
            F.max(F.col("de_id_value").cast("long")).alias("codes"),
        )
        .collect()
    )
    return outcome._replace(
        mapping_rows=sum(row.cells for row in column_stats),
        code_count=sum(row.codes for row in column_stats),
    )


def _rejected_outcome(error: DeidConfigError) -> JobOutcome:
    logger.info("rejected a config: %s", error)
    return JobOutcome("rejected", error.code.value)
