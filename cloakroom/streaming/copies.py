"""Deduplicate rows that a stream delivers more than once."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cloakroom.tasks import make_task_function


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late duplicates arrive. Select columns beforehand.

    Streaming ``dropDuplicates`` has no map-side aggregation and would shuffle every duplicate of a
    key to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """
    locally_deduplicated_df = stream_df.mapInArrow(
        make_task_function(_deduplicate_batches, key), stream_df.schema
    )
    return locally_deduplicated_df.dropDuplicates([key])


def _deduplicate_batches(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))
