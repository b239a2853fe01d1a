"""Small test corpora. All texts here are synthetic."""

import random
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import table

SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = [
    "fingerprint",
    "node",
    "doc_key",
    "text_hash",
    "runs",
    "_runs",
    "_identity0",
    "_fields0",
    "_plan",
    "size",
    "key",
    "start",
    "first",
    "words",
    "label",
    "kept",
    "n_tokens",
    "given",
    "removed_spans",
    "license_spans",
    "a.b",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_text(seed, num_words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tar",
        "vé",
        "on",
        "ris",
        "da",
        "pu",
        "el",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return " ".join(sentences)


PASSAGE = generate_text("passage", 90)
LONG_TEXT = f"{generate_text('long', 30_000)} {PASSAGE} Released under the MIT License."

EDGE_CASE_DOCS = [
    Doc(1, generate_text(1, 400)),
    Doc(2, generate_text(1, 400)),
    Doc(3, generate_text(1, 400) + " addendum", "books"),
    Doc(4, None),
    Doc(5, "", None),
    Doc(6, " \t\n\v\f\r "),
    Doc(7, "one", None),
    Doc(8, f"  {generate_text(8, 30)}\n{PASSAGE}\t{generate_text(9, 30)}\n", "books"),
    Doc(9, f"{PASSAGE} {generate_text(10, 25)} {PASSAGE}", "Ärger"),
    Doc(10, "ha " * 1500),
    Doc(11, "tick tock " * 90 + generate_text(11, 30)),
    Doc(12, "ÀB İ Σ x y \U0001f600\x00z\x1cw\x85 é <|endoftext|> it's 中文" * 9),
    Doc(13, LONG_TEXT, "books"),
    Doc(14, generate_text(14, 120)),
    Doc(14, generate_text(14, 120)),
    Doc(15, generate_text(15, 70), None),
    Doc(15, generate_text(16, 70), None),
    Doc(None, generate_text(17, 70)),
    Doc(None, generate_text(1, 400)),
    Doc(None, None, None),
    Doc(-(2**62), generate_text(18, 70)),
    Doc(2**62, generate_text(18, 70).upper()),
]


def create_documents_df(spark, rows, partitions=3):
    """Create a repartitioned DataFrame with extra columns to test for name collisions."""
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return table(spark, SCHEMA, rows).repartition(partitions).select("*", *extra_cols)


def load_docs(data_dir):
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(Doc._fields)
    ).to_pylist()
    return [Doc(**row) for row in rows]


def assert_extra_columns_preserved(result_df, replaced=()):
    """Assert that column names are unique and extra columns not in ``replaced`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert set(result_df.select(preserved_cols).first()) == {"extra"}
