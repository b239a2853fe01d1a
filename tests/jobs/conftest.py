"""Start the selected jobs up front and concurrently, since planning dominates on small tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SMALL_LIMITS

MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="package")
def started_jobs(request, spark, tables):
    """Submit the selected jobs. Set TEST_SMALL_LIMITS to force large-table plans."""
    session = spark.newSession()
    if os.environ.get("TEST_SMALL_LIMITS"):
        for key, value in SMALL_LIMITS.items():
            session.conf.set(key, value)
    selected_tests = [
        test for test in request.session.items if request.node in test.listchain()
    ]
    jobs = [
        test.callspec.params["job"]
        for test in selected_tests
        if "job" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {job: pool.submit(job, session, tables.path) for job in dict.fromkeys(jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job):
    """Return the job result for a test decorated with ``parametrize_jobs``."""
    return started_jobs[job].result()
