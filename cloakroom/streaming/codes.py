"""Mask a stream with codes from a stored dictionary, since a dense rank needs the whole table.

The dictionary is partitioned into buckets by a hash of the value. Each micro-batch reads only the
buckets for its own values and filters for matching entries during the scan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.functions.names import column, make_helper_names, make_unique_name
from cloakroom.functions.values import strip_collation, from_text, to_text
from cloakroom.operators.dictionaries import (
    CODE,
    serialize_dictionary,
    extend_dictionaries,
    get_max_codes,
)
from cloakroom.operators.joins import balanced_join, stage_matching_rows, union_all
from cloakroom.operators.masking import CodedRows, attach_codes
from cloakroom.plans.release import apply_row_rules
from cloakroom.plans.spec import DeidSpec
from cloakroom.sources import tables
from cloakroom.staging import stage
from cloakroom.streaming.batches import (
    StreamRun,
    read_previous_batches,
    overwrite_batch,
)
from cloakroom.streaming.copies import deduplicate_stream

DICTIONARY_SCHEMA = "column_name string, code long, original_value string"
BUCKET = "bucket"

# Do not change: the partition layout of stored dictionaries depends on the bucket count.
_BUCKETS = 16

_LAST_CODES_PROPERTY = "cloakroom.last_codes"


def store_dictionary(entries_df: DataFrame, table_name: str) -> None:
    """Write entries, such as the output of ``compact_mapping``, as a stream's dictionary table."""
    tables.write_table(_assign_buckets(entries_df), table_name, [BUCKET])


def mask_with_known_codes(
    stream_df: DataFrame,
    spec: DeidSpec,
    key: str,
    *,
    dictionary: str,
    output: str,
    held: str,
    run: StreamRun,
) -> StreamingQuery:
    """Deduplicate by ``key`` and publish rows masked with a table written by ``store_dictionary``.

    Rows with a value missing from the dictionary are written unchanged to the restricted ``held``
    table. The dictionary must not change while the query runs.
    """
    validate_unseeded_spec(spec, stream_df)
    code_cols = make_helper_names("code", spec.masked, stream_df.columns)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = stage(batch_df)
        dictionary_df = find_candidate_entries(
            df, spec.masked, tables.read_table(batch_df.sparkSession, dictionary)
        )
        for name, code_col in code_cols.items():
            df = _look_up_code(df, name, dictionary_df, code_col)
        is_unmatched = reduce(
            or_, [F.col(code_col).isNull() for code_col in code_cols.values()]
        )
        masked_df = CodedRows(df.filter(~is_unmatched), code_cols).masked()
        overwrite_batch(
            df.filter(is_unmatched).drop(*code_cols.values()), held, batch_id
        )
        overwrite_batch(apply_row_rules(masked_df, spec), output, batch_id)

    return run.for_each_batch(deduplicate_stream(stream_df, key), publish_batch)


def mask_with_incremental_codes(
    stream_df: DataFrame,
    spec: DeidSpec,
    *,
    dictionary: str,
    output: str,
    run: StreamRun,
) -> StreamingQuery:
    """Mask and publish every row, permanently assigning each new value its column's next code."""
    validate_unseeded_spec(spec, stream_df)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        masked_df = mask_batch(stage(batch_df), spec.masked, dictionary, batch_id)
        overwrite_batch(apply_row_rules(masked_df, spec), output, batch_id)

    return run.for_each_batch(stream_df, publish_batch)


def mask_batch(
    batch_df: DataFrame, columns: Sequence[str], dictionary: str, batch_id: int
) -> DataFrame:
    """Add a micro-batch's new values to the restricted ``dictionary`` table, then mask the batch.

    Only entries from previous batches are looked up, so a retry assigns the same codes. The max
    codes before and after the batch are stored in a table property to avoid scanning for them.
    """
    spark = batch_df.sparkSession
    dictionary_df = read_previous_batches(
        spark, dictionary, batch_id, f"{DICTIONARY_SCHEMA}, {BUCKET} long"
    )
    max_codes_before = dict.fromkeys(columns, 0) | _get_last_codes(
        spark, dictionary, batch_id
    )
    dictionaries = extend_dictionaries(
        batch_df,
        find_candidate_entries(batch_df, columns, dictionary_df),
        max_codes_before,
    )
    new_entries_df = union_all(
        serialize_dictionary(name, dictionaries[name]).filter(
            F.col(CODE) > max_codes_before[name]
        )
        for name in columns
    )
    overwrite_batch(_assign_buckets(new_entries_df), dictionary, batch_id, [BUCKET])
    max_new_codes = get_max_codes(new_entries_df, columns)
    max_codes_after = {
        name: max(max_codes_before[name], max_new_codes[name]) for name in columns
    }
    metadata = {
        "batch_id": batch_id,
        "before": max_codes_before,
        "after": max_codes_after,
    }
    tables.write_json_properties(spark, dictionary, {_LAST_CODES_PROPERTY: metadata})
    return attach_codes(batch_df, dictionaries).masked()


def find_candidate_entries(
    batch_df: DataFrame, columns: Sequence[str], dictionary_df: DataFrame
) -> DataFrame:
    """Return the dictionary entries whose hash matches that of a value in the batch."""
    hashes = [
        _hash_value(to_text(column(name), batch_df.schema[name].dataType))
        for name in columns
    ]
    batch_hashes_df = batch_df.select(F.explode(F.array(*hashes)).alias("hash"))
    buckets = (
        batch_hashes_df.select(F.pmod("hash", F.lit(_BUCKETS))).distinct().collect()
    )
    pruned_df = dictionary_df.filter(
        F.col(BUCKET).isin([bucket for (bucket,) in buckets])
    )
    hashed_df = pruned_df.withColumn("hash", _hash_value(F.col("original_value")))
    return stage_matching_rows(hashed_df, batch_hashes_df, ["hash"]).drop(
        "hash", BUCKET
    )


def validate_unseeded_spec(spec: DeidSpec, stream_df: DataFrame) -> None:
    """Validate the spec for a job without a seed, which cannot reproduce date shifts on retry."""
    spec.check(stream_df.schema)
    if spec.shifted:
        raise ValueError(
            "shift the stream beforehand, by shift_dates with a seed and a key"
        )
    if not spec.masked:
        raise ValueError("nothing is masked; see cloakroom.streaming.row_rules")


def _look_up_code(
    df: DataFrame, name: str, dictionary_df: DataFrame, code_col: str
) -> DataFrame:
    """Add ``code_col`` with each value's code (null if unmatched) using one null-safe left join."""
    join_key = make_unique_name("value", df.columns)
    data_type = strip_collation(df.schema[name].dataType)
    lookup_df = dictionary_df.filter(F.col("column_name") == name).select(
        from_text(F.col("original_value"), data_type).alias(join_key),
        F.col(CODE).alias(code_col),
    )
    keyed_df = df.withColumn(join_key, column(name).cast(data_type))
    return balanced_join(keyed_df, lookup_df.distinct(), [join_key]).drop(join_key)


def _get_last_codes(
    spark: SparkSession, dictionary: str, batch_id: int
) -> dict[str, int]:
    """Return the max code assigned to each column by previous batches."""
    exists = tables.table_exists(spark, dictionary)
    if not (
        metadata := exists
        and tables.read_json_property(spark, dictionary, _LAST_CODES_PROPERTY)
    ):
        return {}
    return metadata["before"] if metadata["batch_id"] == batch_id else metadata["after"]


def _assign_buckets(entries_df: DataFrame) -> DataFrame:
    bucket = F.pmod(_hash_value(F.col("original_value")), F.lit(_BUCKETS))
    return entries_df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)


def _hash_value(text: Column) -> Column:
    """Hash a serialized value, ignoring its sign so that 0.0 and -0.0 get the same hash."""
    return F.xxhash64(F.ltrim(text, F.lit("-")))
