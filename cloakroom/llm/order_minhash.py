"""Order MinHash signatures (Marçais et al., 2019), using only built-in Spark functions.

Standard MinHash treats a text as a set of k-mers, so it ignores repetition and reordering. Here
each k-mer is tagged with its occurrence number, several min-hash k-mers are selected per signature
slot, and these are hashed in text order. Two texts match in a slot only if they share those k-mers
in the same order, so similarity decreases as edit distance increases.

Each k-mer in a slot is the minimum under a separate hash function. This makes selection a plain
aggregate, which Spark code-generates and computes before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import column
from cloakroom.llm.corpus import WORD_PATTERN, text_or_empty, extract_words

# The hash and text position are packed into one long, so sorting by hash retains the position.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def order_minhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    kmer_units: int = 2,
    kmers_per_slot: int = 2,
    slots: int = 32,
    unit: str = WORD_PATTERN,
) -> DataFrame:
    """Return the ``keys`` columns and the ``signature`` of ``text``: an array of ``slots`` hashes.

    A k-mer is ``kmer_units`` consecutive matches of the regex ``unit``: words by default, or
    characters with ``(?s).``. Identical texts have identical signatures.

    A shorter text forms a single k-mer, null text is treated as empty, and long text is not
    truncated. Keys may be null. Rows are deduplicated by keys and text, so different texts with the
    same key each produce a row. Empty input returns no rows, and other columns are ignored.
    """
    if min(kmer_units, kmers_per_slot, slots) < 1:
        raise ValueError("k-mers, slots and signatures must not be empty")
    key_aliases = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(
        *[
            column(name).alias(alias)
            for name, alias in zip(keys, key_aliases, strict=True)
        ],
        F.xxhash64(text_or_empty()).alias("text_hash"),
        extract_words(text_or_empty(), unit).alias("units"),
    )
    min_hashes = [
        F.min(_pack_position(F.xxhash64(F.lit(seed), "kmer"), F.col("place")))
        for seed in range(slots * kmers_per_slot)
    ]
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda slot: _hash_in_order(
            F.slice("minima", slot * kmers_per_slot + 1, kmers_per_slot)
        ),
    )
    return (
        _explode_numbered_kmers(texts, kmer_units)
        .groupBy(*key_aliases, "text_hash")
        .agg(F.array(*min_hashes).alias("minima"))
        .select(*key_aliases, signature)
        .toDF(*keys, "signature")
    )


def signature_similarity(signature_a: Column, signature_b: Column) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    matches = F.zip_with(signature_a, signature_b, lambda left, right: left == right)
    return F.size(F.array_remove(matches, False)) / F.size(signature_a)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with 16 lowercase hex digits per slot."""
    digits = F.transform(signature, lambda slot: F.lpad(F.hex(slot), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _explode_numbered_kmers(texts: DataFrame, kmer_units: int) -> DataFrame:
    """Return one row per k-mer, with its ``place`` and a ``kmer`` hash of (k-mer, occurrence).

    Sorting the k-mer array within each row groups identical k-mers into runs, in text order.
    """

    def hash_kmer_at(position: Column) -> Column:
        units = [F.get("units", position + offset) for offset in range(kmer_units)]
        return _pack_position(F.xxhash64(*units), position)

    def is_run_boundary(idx: Column) -> Column:
        return ~_unpack_hash(F.get("kmers", idx)).eqNullSafe(
            _unpack_hash(F.get("kmers", idx - 1))
        )

    positions = F.sequence(F.lit(0), F.greatest(F.size("units") - kmer_units, F.lit(0)))
    num_runs = F.size("edges") - 1
    occurrences = F.zip_with(
        F.slice("edges", 1, num_runs),
        F.slice("edges", 2, num_runs),
        lambda start, stop: F.sequence(F.lit(1), stop - start),
    )
    return (
        texts.withColumn("kmers", F.sort_array(F.transform(positions, hash_kmer_at)))
        .withColumn(
            "edges", F.filter(F.sequence(F.lit(0), F.size("kmers")), is_run_boundary)
        )
        .withColumn("occurrences", F.flatten(occurrences))
        .select(
            "*",
            F.inline_outer(F.arrays_zip("kmers", "occurrences")).alias(
                "kmer", "number"
            ),
        )
        .withColumns(
            {
                "kmer": F.xxhash64(_unpack_hash(F.col("kmer")), "number"),
                "place": _unpack_position(F.col("kmer")),
            }
        )
    )


def _hash_in_order(kmers: Column) -> Column:
    by_position = F.transform(
        kmers,
        lambda kmer: F.struct(_unpack_position(kmer), _unpack_hash(kmer).alias("hash")),
    )
    return F.xxhash64(F.sort_array(by_position)["hash"])


def _pack_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)
