"""Helpers for running operator steps as Arrow UDFs, or with checkpointing and cleanup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.staging import create_scoped_folder, staging_scope
from cloakroom.tasks import make_task_function

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to checkpoint its result to shared storage and delete intermediate data.

    Downstream steps read the staged table, so executor loss never recomputes earlier lineage.
    Shuffle files are deleted after each write, so an operator's peak disk usage is that of its
    largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(
            value.sparkSession for value in all_args if isinstance(value, DataFrame)
        )
        folder = create_scoped_folder(spark)
        with staging_scope(), _enable_shuffle_cleanup(spark):
            return folder.stage(step(*args, **kwargs))

    return wrapper


def apply_arrow_udf(
    func: Callable, return_type: str, *args: object, **inputs: Column
) -> Column:
    """Apply ``func(*args, batch)`` as an Arrow UDF, where ``batch`` holds the ``inputs`` columns."""
    task_func = make_task_function(func, *args)
    input_names = list(inputs)

    def apply(*arrays: pa.Array) -> pa.Array:
        return task_func(pa.record_batch(list(arrays), names=input_names))

    apply.__name__ = func.__name__.lstrip("_")
    return F.arrow_udf(apply, return_type)(*inputs.values())


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
