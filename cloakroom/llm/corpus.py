"""Shared helpers for document keys, tokenization and joining results back to documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import make_helper_names

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so documents are keyed by ID and text hash. Neither key column is
# ever null, and a missing ID sorts last.
IDENTITY_COLUMNS = ["doc_key", "text_hash"]
IDENTITY_SCHEMA = "doc_key long, text_hash long"
MISSING_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def identity() -> dict[str, Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``, computed from ``doc_id`` and ``text``."""
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``IDENTITY_COLUMNS`` and ``text``, replacing null text with the empty string."""
    keys = [expr.alias(name) for name, expr in identity().items()]
    return docs.select(*keys, text_or_empty().alias("text"))


def attach(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` to ``docs`` as the column ``name``, which is null for unmatched rows.

    ``results`` must have ``IDENTITY_COLUMNS``, then one value column, and at most one row per key.
    """
    keys = make_helper_names("identity", IDENTITY_COLUMNS, [*docs.columns, name])
    keyed = docs.withColumns({keys[key]: expr for key, expr in identity().items()})
    joined = keyed.drop(name).join(
        results.toDF(*keys.values(), name), [*keys.values()], "left"
    )
    return joined.drop(*keys.values())


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once, and add or replace a column for each of its fields."""
    [struct_col] = make_helper_names("fields", ["fields"], df.columns).values()
    df = df.withColumn(struct_col, fields)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
