"""Apply the stateless row-level rules (shift, remove and bucket) to a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from cloakroom.functions.draws import Seed
from cloakroom.plans.release import apply_row_rules
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.sources.csv_files import load_exports
from cloakroom.sources.tables import ensure_table, literal_table
from cloakroom.streaming.batches import BATCH_ID, StreamRun, overwrite_batch
from cloakroom.streaming.copies import deduplicate_stream


def publish_deduplicated_stream(
    stream_df: DataFrame,
    spec: DeidSpec,
    key: str,
    seed: Seed,
    output: str,
    run: StreamRun,
) -> StreamingQuery:
    """Publish one de-identified row per ``key``, regardless of late or duplicate delivery.

    The date offset is derived from the seed and key, so even a replay into a new table never
    reveals a different shift of the same row. Rules apply first, so originals are never shuffled.
    """
    spec.check(stream_df.schema)
    spec.require(key, Rule.NONE)
    if spec.masked:
        raise ValueError("masking needs a dictionary; see cloakroom.streaming.codes")
    return run.to_table(
        deduplicate_stream(apply_row_rules(stream_df, spec, seed, key), key), output
    )


def publish_csv_exports(
    lines_df: DataFrame,
    schema: StructType,
    spec: DeidSpec,
    output: str,
    quarantine: str,
    run: StreamRun,
) -> StreamingQuery:
    """De-identify incoming CSV exports from a ``read_lines`` stream.

    Malformed lines contain original values, so they go to the restricted ``quarantine`` table.
    """
    spec.check(schema)
    if spec.masked or spec.shifted:
        raise ValueError(
            "exports have neither key nor dictionary: only remove and bucket apply"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_result = load_exports(batch_df, schema)
        overwrite_batch(load_result.quarantine, quarantine, batch_id)
        overwrite_batch(apply_row_rules(load_result.rows, spec), output, batch_id)

    # Create the output table up front so recipients can query it before the first file arrives.
    spark = lines_df.sparkSession
    empty_df = literal_table(
        spark, [], StructType([lines_df.schema["file_name"], *schema])
    )
    fields = [
        *apply_row_rules(empty_df, spec).schema,
        StructField(BATCH_ID, LongType()),
    ]
    ensure_table(spark, output, StructType(fields), [BATCH_ID])
    return run.for_each_batch(lines_df, publish_batch)
