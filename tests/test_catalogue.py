"""Tests for the job catalogue and its documentation."""

import inspect
import re
from pathlib import Path

from cloakroom.jobs.catalogue import get_all_jobs

JOBS_DOC_PATH = Path(__file__).resolve().parents[1] / "docs" / "jobs.md"


def test_every_job_accepts_spark_and_data_dir_and_has_detailed_docstring():
    for job in get_all_jobs().values():
        inspect.signature(job).bind(spark=None, data_dir="")
        assert "\n\n" in inspect.getdoc(job)


def test_documented_jobs_match_catalogue():
    rows = [
        line for line in JOBS_DOC_PATH.read_text().splitlines() if line.startswith("|")
    ]
    assert sorted(re.findall(r"`(\w+)`", "\n".join(rows))) == sorted(get_all_jobs())
