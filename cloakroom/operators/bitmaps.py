"""Filter a large table at scan time against a set that is too large to broadcast as rows.

The set is stored as a bitmap, with one bit per row id or a few bits per key for other key types.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType

from cloakroom.functions.names import ROW_ID, column, make_unique_name
from cloakroom.functions.values import strip_collation
from cloakroom.settings import BROADCAST_BYTES
from cloakroom.staging import stage

# A bitmap is a table with one row per block of _BLOCK_WORDS 64-bit words, omitting all-zero blocks.
_BLOCK_BITS = 4
_BLOCK_WORDS = 1 << _BLOCK_BITS

# Size of one block in a broadcast hash table.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64

# These settings give the Bloom filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class RowIdSet:
    """An exact set of row ids, broadcast if its measured size fits and shuffle-joined otherwise."""

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "RowIdSet":
        blocks = _build_bitmap(df, *_row_word_and_mask())
        can_broadcast = blocks.count() * _BLOCK_BYTES <= BROADCAST_BYTES.get(
            df.sparkSession
        )
        return cls(blocks.hint("broadcast" if can_broadcast else "shuffle_hash"))

    def pick(self, df: DataFrame) -> DataFrame:
        return _filter_by_bitmap(df, self.blocks, *_row_word_and_mask(), is_set=True)

    def drop(self, df: DataFrame) -> DataFrame:
        return _filter_by_bitmap(df, self.blocks, *_row_word_and_mask(), is_set=False)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, plus false positives, without shuffling it.

    Follow this with an exact join. The filter never exceeds the broadcast size limit; keys beyond
    its capacity only increase the false positive rate.
    """
    if not all(
        _are_hash_compatible(df.schema[name].dataType, keys_df.schema[name].dataType)
        for name in on
    ):
        return df
    max_words = BROADCAST_BYTES.get(df.sparkSession) // _BLOCK_BYTES * _BLOCK_WORDS
    num_words = max(_BLOCK_WORDS, min(keys_df.count() // _KEYS_PER_WORD, max_words))
    key_hash = F.xxhash64(*map(column, on))
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_masks = [_bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY)]
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    return _filter_by_bitmap(
        df,
        F.broadcast(_build_bitmap(keys_df, word_idx, mask)),
        word_idx,
        mask,
        is_set=True,
    )


def _are_hash_compatible(left: DataType, right: DataType) -> bool:
    """Return whether equal values of the two types are guaranteed to have equal hashes."""
    return isinstance(left, AtomicType) and left == right == strip_collation(left)


def _row_word_and_mask() -> tuple[Column, Column]:
    return F.shiftright(F.col(ROW_ID), 6), _bit_mask(F.col(ROW_ID))


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _build_bitmap(df: DataFrame, word_idx: Column, mask: Column) -> DataFrame:
    """Build and stage a bitmap by ORing each row's ``mask`` into the word at ``word_idx``."""
    entries = df.select(
        F.shiftright(word_idx, _BLOCK_BITS).alias("block"),
        (word_idx % _BLOCK_WORDS).alias("word"),
        mask.alias("bits"),
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {i}, bits, 0L))" for i in range(_BLOCK_WORDS)
    )
    return stage(
        entries.groupBy("block").agg(F.expr(f"array({words_sql})").alias("words"))
    )


def _filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, word_idx: Column, mask: Column, is_set: bool
) -> DataFrame:
    block_col, words_col = (
        make_unique_name(base_name, df.columns) for base_name in ("block", "words")
    )
    join_condition = F.shiftright(word_idx, _BLOCK_BITS) == F.col(block_col)
    word = F.coalesce(
        F.get(F.col(words_col), (word_idx % _BLOCK_WORDS).cast("int")), F.lit(0)
    )
    has_bits = word.bitwiseAND(mask) == mask
    joined = df.join(bitmap.toDF(block_col, words_col), join_condition, "left")
    return joined.filter(has_bits if is_set else ~has_bits).drop(block_col, words_col)
