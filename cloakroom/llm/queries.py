"""Queries that run each operator with production settings on a full table in a data directory.

Queries return ids, counts and digests, which are small enough to compare between runs. Call the
operators directly to get the texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.corpus import text_or_empty, word_count, extract_words
from cloakroom.llm.embedding_dedup import group_near_vectors
from cloakroom.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES
from cloakroom.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from cloakroom.llm.mixing import (
    MixConfig,
    count_copies,
    assign_cyclic_weights,
    letter_share,
)
from cloakroom.llm.packing import assign_sequences, tokenize_and_split
from cloakroom.llm.quality import classify_quality, fit_quality_model
from cloakroom.llm.simhash import group_near_duplicates
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.suffix_dedup import remove_repeated_bytes
from cloakroom.llm.vocabularies import get_vocabulary_path
from cloakroom.staging import stage

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.9
PASSAGE_WORDS = 20
REPEAT_BYTES = 400

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_production_recipe(docs: DataFrame, **metrics: Column) -> MixConfig:
    """Return the production mix config. ``metrics`` may set ``size`` and ``quality`` columns."""
    return MixConfig(
        assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS, **metrics
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    tokenizer_file = get_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(pieces, SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits.

    Returns each document's hex fingerprint and the smallest id in its connected component.
    """
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, regardless of label.

    Returns each vector's neighbour count, its group, and whether it is the group's representative.
    """
    return group_near_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), MIN_COSINE
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and return each piece's position."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    ``n_base`` and ``base_labels`` summarize matches of the three base phrases, and ``first_word``
    and ``last_word`` are the start positions of the first and last such match. ``labels`` covers
    all templates, and ``score`` is the highest span score, or 0 if nothing matches.
    """

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    docs = read_documents(spark, data_dir)
    docs_with_counts = docs.withColumn(
        "n_words", word_count(text_or_empty(), LICENSE_WORD_PATTERN)
    )
    spans = F.col("license_spans")
    base_template_ids = [DEFAULT_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(spans, lambda span: span["template"].isin(base_template_ids))
    return scan_licenses(docs_with_counts, DEFAULT_TEMPLATES).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 to 150% of the word count, in at most two epochs.

    Returns each document's word count, its source's word count and target, and the number of words
    sampled from the document.
    """
    metrics_df = stage(
        read_documents(spark, data_dir).select(
            "doc_id",
            "source",
            word_count(text_or_empty()).alias("words"),
            letter_share().alias("quality"),
        )
    )
    mix_config = build_production_recipe(
        metrics_df, size=F.col("words"), quality=F.col("quality")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return count_copies(metrics_df, mix_config).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word passage that duplicates an earlier one in the corpus.

    Returns each document's total and removed word counts, and a digest of the remaining words
    joined by spaces.
    """
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_WORDS
    )
    return deduped_df.withColumn("kept", extract_words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + _total_removed_length()).alias("n_words"),
        _total_removed_length().alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus, then score and flag the same documents."""
    docs = read_documents(spark, data_dir)
    return classify_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of any 400-byte substring that appears more than once.

    Returns each document's total and removed byte counts, the number of removed spans, and a digest
    of the remaining bytes.
    """
    return remove_repeated_bytes(read_documents(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        (F.length("kept_bytes") + _total_removed_length()).alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _total_removed_length() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "removed_spans", zero, lambda total, span: total + span["length"]
    )
