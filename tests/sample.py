"""Five synthetic hospital encounters and a job config that exercises every rule."""

from datetime import date

from cloakroom.jobs.hospital import ENCOUNTER_SCHEMA, STANDARD_RULES, store_config
from tests.support import table

ENCOUNTERS_CSV = """\
9182,G902,8712,2022-12-24,2023-01-01,2023-01-11,175,green,11,710.0
5819,Z981,1234,2022-11-14,2022-11-15,2022-11-25,1829,blue,72,1098.0
1234,A182,1234,2023-01-15,2023-01-19,2023-01-29,1273,red,58,1991.2
1234,A172,1234,2022-12-08,2022-12-14,2022-12-24,1906,purple,98,8123.0
7102,Y317,6120,2022-11-20,2022-11-23,2022-12-03,2189,yellow,81,19208.0
"""
_PARSERS = [int, str, int, *[date.fromisoformat] * 3, int, str, int, float]
ROWS = [
    tuple(parse(text) for parse, text in zip(_PARSERS, line.split(","), strict=True))
    for line in ENCOUNTERS_CSV.splitlines()
]


def create_encounters_df(spark, rows=ROWS):
    return table(spark, ENCOUNTER_SCHEMA, rows)


def write_job_input_and_config(sandbox, spec=STANDARD_RULES, rows=ROWS):
    """Write the encounters as ``input`` along with a job config, and return the config name."""
    return store_config(
        sandbox, sandbox.store("input", create_encounters_df(sandbox.spark, rows)), spec
    )
