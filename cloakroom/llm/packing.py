"""Pack tokenized documents into fixed-length sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The plan is computed from the length histogram, whose size is bounded
by the sequence length. Spark ranks the pieces by length, and each rank maps to a slot in the plan.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import ROW_ID
from cloakroom.llm.arrays import (
    CHUNK_BYTES,
    iter_chunks,
    expand_ranges,
    lengths_to_offsets,
)
from cloakroom.llm.corpus import text_or_empty
from cloakroom.llm.steps import durable
from cloakroom.llm.vocabularies import ID_TYPE, BroadcastVocabulary, TextEncoder
from cloakroom.operators.numbering import add_row_id
from cloakroom.sources.tables import literal_table
from cloakroom.staging import stage
from cloakroom.tasks import make_task_function


class PackingPattern(NamedTuple):
    """``count`` consecutive sequences with the same piece lengths and ``filled`` tokens each."""

    filled: int
    first_sequence: int
    count: int


class Placement(NamedTuple):
    """A round-robin assignment of ``count`` pieces to ``sequences`` consecutive sequences.

    The pieces have consecutive ranks and equal length. In each sequence, they start at
    ``first_offset``.
    """

    first_rank: int
    count: int
    first_sequence: int
    sequences: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``max_tokens`` ids.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (encoded as little-endian uint32).

    Null or empty text yields one piece containing only ``end_id``. Long texts are not truncated.
    Every row is treated as a document, including duplicates and rows with a null id. Empty input
    yields no pieces, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError(f"a sequence holds at least one token, not {max_tokens}")
    vocabulary = BroadcastVocabulary(docs.sparkSession, tokenizer_file, TextEncoder)
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        make_task_function(_tokenize_and_split_batches, vocabulary, end_id, max_tokens),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


@durable
def assign_sequences(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset`` according to its ``length``.

    Pieces are contiguous within a sequence. Ties on length are broken by a hash of all columns,
    which is deterministic and spreads out adjacent documents. Duplicate pieces each get their own
    slot. All columns pass through, so drop ``ids`` first if only the layout is needed. Raises
    ``ValueError`` if a length is null or outside 1 to ``max_tokens``.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    placements = plan_packing(histogram, max_tokens)

    # Join on equal-width rank buckets to avoid skew, regardless of the length distribution.
    bucket_size = sum(histogram.values()) // max(len(placements), 1) + 1
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    buckets_sql = f"sequence(first_rank div {bucket_size}, (first_rank + count - 1) div {bucket_size})"
    placements_df = literal_table(pieces.sparkSession, placements, schema)
    keyed_df = pieces.select(
        F.struct("*").alias("piece"),
        (-F.col("length")).alias("size"),
        F.xxhash64("*").alias("tie"),
    )
    ranked_df = add_row_id(keyed_df, ["size", "tie"], keep=["piece"])
    relative_rank = F.col(ROW_ID) - 1 - F.col("first_rank")
    slot_index = F.call_function("div", relative_rank, F.col("sequences"))
    return (
        ranked_df.withColumn("cell", F.expr(f"({ROW_ID} - 1) div {bucket_size}"))
        .join(placements_df.withColumn("cell", F.explode(F.expr(buckets_sql))), "cell")
        .filter(relative_rank.between(0, F.col("count") - 1))
        .select(
            "piece.*",
            (F.col("first_sequence") + relative_rank % F.col("sequences")).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot_index * F.col("piece.length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(
    assigned_pieces: DataFrame, pad_id: int = 0, max_tokens: int = 4096
) -> DataFrame:
    """Concatenate the ``ids`` of assigned pieces into one training row per ``sequence_id``.

    ``n_tokens`` is the length before padding, and ``pieces`` records each document's position. A
    sequence is padded to ``max_tokens`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    num_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(max_tokens)
        * ID_TYPE.itemsize
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn("ids", F.rpad(ids, padded_bytes.cast("int"), padding))
        .withColumn(
            "pieces", F.transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def plan_packing(histogram: Mapping[int, int], max_tokens: int) -> list[Placement]:
    """Assign piece lengths, longest first, to the least-filled sequences with enough capacity.

    Pieces are ranked from 0 in that order. Each length adds at most three patterns, so runtime and
    plan size are bounded by ``max_tokens`` regardless of the number of pieces.
    """
    patterns: list[PackingPattern] = []
    placements: list[Placement] = []
    rank = num_sequences = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if not patterns or patterns[0].filled + length > max_tokens:
                num_new_sequences = max(1, remaining // (max_tokens // length))
                heapq.heappush(
                    patterns, PackingPattern(0, num_sequences, num_new_sequences)
                )
                num_sequences += num_new_sequences
            filled, first_sequence, count = heapq.heappop(patterns)
            if remaining < count:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        filled, first_sequence + remaining, count - remaining
                    ),
                )
                count = remaining
            # Keep adding one piece per sequence while this pattern is least filled and has capacity.
            max_offset = min(
                patterns[0].filled if patterns else max_tokens, max_tokens - length
            )
            num_slots = min((max_offset - filled) // length + 1, remaining // count)
            placements.append(
                Placement(rank, num_slots * count, first_sequence, count, filled)
            )
            heapq.heappush(
                patterns,
                PackingPattern(filled + num_slots * length, first_sequence, count),
            )
            rank = rank + num_slots * count
            remaining = remaining - num_slots * count
    return placements


def _tokenize_and_split_batches(
    vocabulary: BroadcastVocabulary,
    end_id: int,
    max_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=4 * CHUNK_BYTES):
        ids, offsets = vocabulary.loaded().encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        doc_indices, piece_indices = expand_ranges(0, -(-doc_tokens // max_tokens))
        start = piece_indices * max_tokens
        length = np.minimum(doc_tokens[doc_indices] - start, max_tokens)
        byte_offsets = (lengths_to_offsets(length) * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )
