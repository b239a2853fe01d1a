"""Tests for Spark session config overrides applied while jobs run."""

from contextlib import ExitStack

from cloakroom.settings import sortable_splits
from tests.support import settings

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def test_split_size_is_restored_only_after_last_overlapping_job_ends(spark):
    with settings(spark, {SPLIT_BYTES: "1g"}), ExitStack() as first_job_stack:
        first_job_stack.enter_context(sortable_splits(spark))
        with sortable_splits(spark):
            first_job_stack.close()
            assert spark.conf.get(SPLIT_BYTES) == str(32 * 1024 * 1024)
        assert spark.conf.get(SPLIT_BYTES) == "1g"
