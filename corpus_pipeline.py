"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet, so a failure recomputes at most one stage. All stages but the last preserve
their input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm import queries
from cloakroom.llm.corpus import WORD_PATTERN
from cloakroom.llm.mixing import mix_sources
from cloakroom.llm.quality import drop_low_quality, fit_quality_model
from cloakroom.llm.simhash import drop_near_duplicates
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.staging import create_scoped_folder, staging_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``docs``, including null and empty texts.

    The prediction depends only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from each ``text`` and recompute ``n_chars``.

    A document is dropped if all its words are removed. One with nothing to remove is unchanged,
    even if its text is null or empty. Rows with the same id and text get the same edits.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_modified = F.size("removed_spans") > 0
    output_rows = F.when(~is_modified, F.array("given")).when(
        F.col("text").rlike(WORD_PATTERN), F.array(updated_row)
    )
    return remove_repeated_passages(wrapped_df, queries.PASSAGE_WORDS).select(
        F.inline(output_rows)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, returning each row zero, one or two times.

    A null source is treated as its own source, and a null or empty text counts as zero words.
    """
    return mix_sources(docs, queries.build_production_recipe(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each chunk. Duplicate rows are each packed.

    A null or empty text produces one chunk containing the end-of-document token id.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_documents(spark, sf_dir)
    current_folder = None
    for _, apply_stage in STAGES:
        previous_folder = current_folder
        current_folder = create_scoped_folder(spark)
        with staging_scope():
            docs = current_folder.stage(apply_stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
    return docs
