"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for its
*diagonal*: its position in the document minus its position in the template. A verbatim match puts
all its votes on one diagonal, and an inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are therefore merged into a span, which is then verified.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.llm.corpus import (
    IDENTITY_COLUMNS,
    ascii_lower,
    attach,
    select_keyed_texts,
    extract_words,
)
from cloakroom.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from cloakroom.settings import BROADCAST_BYTES

# A word is a sequence of digits, ASCII letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Upper bound on the size of a template index row, excluding its words and label.
_INDEX_ROW_BYTES = 256


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``license_spans`` to each row: all template matches in its text, sorted by position.

    Each span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, the
    template's ``label``, and a ``score``: the matched words as a fraction of the template or the
    span, whichever is longer. Punctuation and ASCII case are ignored. An exact template must match
    word for word, and every occurrence is reported. Other templates must reach ``min_score`` and
    allow insertions or deletions of up to ``max_drift`` words at a time.

    Null or empty text yields an empty list, and long text is not truncated. Each row gets the spans
    of its own text, even if its ID is null or it is a duplicate. Empty input returns no rows.
    """
    index = _index(docs.sparkSession, templates, ngram_size)
    # Join on the hash, then compare the words so that hash collisions do not count as votes.
    join_condition = (F.col("gram_hash") == F.col("template_hash")) & (
        F.array_contains(F.array("template_gram"), F.col("gram"))
    )
    diagonals = (
        _explode_ngrams(select_keyed_texts(docs), ngram_size)
        .join(index, join_condition)
        .withColumn("diagonal", F.col("place") - F.col("template_place"))
        .groupBy(
            *IDENTITY_COLUMNS,
            "template",
            "label",
            "exact",
            "template_words",
            "diagonal",
        )
        .agg(F.collect_set(F.struct("place", "template_place")).alias("votes"))
    )
    spans = _filter_by_coverage(
        _merge_nearby_diagonals(diagonals, max_drift), ngram_size, min_score
    )
    span = F.struct("first_word", "last_word", "template", "label", "score")
    spans_by_doc = spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_list(span))
    )
    return attach(docs, spans_by_doc, "license_spans").withColumn(
        "license_spans", F.coalesce("license_spans", F.array())
    )


def _explode_ngrams(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``text`` into one row per word n-gram, with ``place``, ``gram`` and ``gram_hash``."""
    num_ngrams = F.greatest(F.size("words") - ngram_size + 1, F.lit(0))
    shifted = [
        F.slice("words", i + 1, num_ngrams).alias(f"word{i}") for i in range(ngram_size)
    ]
    return (
        texts.withColumn(
            "words", extract_words(ascii_lower(F.col("text")), LICENSE_WORD_PATTERN)
        )
        .select("*", F.posexplode(F.arrays_zip(*shifted)).alias("place", "gram"))
        .withColumn("gram_hash", F.xxhash64("gram"))
        .drop("text", "words")
    )


def _index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Build the template n-gram index, with a broadcast hint if it is small enough."""
    word_counts = [
        len(re.findall(LICENSE_WORD_PATTERN, template.text)) for template in templates
    ]
    if not 1 <= ngram_size <= min(word_counts, default=0):
        raise ValueError(f"there must be templates, each of {ngram_size} words or more")
    rows = [
        F.struct(*map(F.lit, (template_id, *template, count)))
        for template_id, (template, count) in enumerate(
            zip(templates, word_counts, strict=True)
        )
    ]
    df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    index = _explode_ngrams(
        df.toDF("template", *LicenseTemplate._fields, "template_words"), ngram_size
    )
    index = index.withColumnsRenamed(
        {
            "place": "template_place",
            "gram": "template_gram",
            "gram_hash": "template_hash",
        }
    )
    index_bytes = sum(
        count * (_INDEX_ROW_BYTES + len(label.encode()))
        + ngram_size * len(text.encode())
        for (label, text, _), count in zip(templates, word_counts, strict=True)
    )
    return (
        F.broadcast(index)
        if index_bytes <= BROADCAST_BYTES.get(spark)
        else index.hint("merge")
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into spans. All later steps reuse this shuffle."""
    window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("template", "diagonal")
    continues_span = (
        ~F.col("exact")
        & (F.col("template") == F.lag("template").over(window))
        & (F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift)
    )
    return (
        diagonals.withColumn("opens_span", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens_span").over(window))
        .groupBy(
            *IDENTITY_COLUMNS, "span", "template", "label", "exact", "template_words"
        )
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _filter_by_coverage(
    spans: DataFrame, ngram_size: int, min_score: float
) -> DataFrame:
    """Keep spans whose matched n-grams cover enough of both the template and the spanned text."""

    def count_covered(positions_col: str) -> Column:
        positions = F.transform(
            positions_col, lambda pos: F.sequence(pos, pos + ngram_size - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    first = F.array_min("votes.place")
    last = F.array_max("votes.place") + ngram_size - 1
    num_matched = F.least(
        count_covered("votes.place"), count_covered("votes.template_place")
    )
    return spans.withColumns(
        {
            "first_word": first.cast("long"),
            "last_word": last.cast("long"),
            "score": num_matched / F.greatest("template_words", last - first + 1),
        }
    ).filter(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(min_score))
