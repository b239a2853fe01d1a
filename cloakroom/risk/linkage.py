"""Measure the risk of linkage attacks that match externally known visits to released rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import ROW_ID
from cloakroom.operators.joins import balanced_join
from cloakroom.operators.nearby import summarize_nearby


def count_candidates(
    known: DataFrame,
    released: DataFrame,
    on: Sequence[str],
    known_date: str,
    released_date: str,
    reach: int,
) -> DataFrame:
    """Add the number of candidate matches in ``released`` to each ``known`` visit.

    ``candidate_rows`` counts the rows that match on the join keys ``on`` and are dated within
    ``reach`` days. A unique match re-identifies the visit, and ``only_row_id`` is that row's ID.
    """
    candidate_stats = summarize_nearby(
        known,
        released,
        on,
        probe_date=known_date,
        event_date=released_date,
        days=(-reach, reach),
        value=ROW_ID,
        into="near",
    )
    return balanced_join(known, candidate_stats, [*on, known_date]).select(
        *known.columns,
        F.coalesce("near.count", F.lit(0)).alias("candidate_rows"),
        F.when(F.col("near.count") == 1, F.col("near.least")).alias("only_row_id"),
    )
