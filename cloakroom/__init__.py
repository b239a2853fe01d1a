"""Config-driven de-identification of Spark tables."""

from cloakroom.errors import DeidConfigError, Fault, IncompleteReleaseError
from cloakroom.operators.masking import build_mapping, mask_columns
from cloakroom.operators.numbering import add_row_id
from cloakroom.operators.rules import (
    bucket_columns,
    draw_day_offset,
    remove_columns,
    shift_dates,
)
from cloakroom.plans.config import JobConfig
from cloakroom.plans.job import deidentify_table, run_job
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release, deidentify
from cloakroom.plans.spec import DeidSpec
from cloakroom.sources.csv_files import read_csv
from cloakroom.sources.tables import read_table, write_mapping, write_output
from cloakroom.staging import staging_scope

__all__ = [
    "DeidConfigError",
    "DeidSpec",
    "Fault",
    "IncompleteReleaseError",
    "JobConfig",
    "PublishedRelease",
    "Release",
    "add_row_id",
    "bucket_columns",
    "build_mapping",
    "deidentify",
    "deidentify_table",
    "draw_day_offset",
    "mask_columns",
    "read_csv",
    "read_table",
    "remove_columns",
    "run_job",
    "shift_dates",
    "staging_scope",
    "write_mapping",
    "write_output",
]
