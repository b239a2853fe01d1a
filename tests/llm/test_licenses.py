import re
from collections import Counter

import pytest

from cloakroom.llm import queries
from cloakroom.llm.license_templates import NOTICES, LicenseTemplate
from cloakroom.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    load_docs,
)
from tests.support import get_executed_plan

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def base_report(doc):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.ascii_lower(doc.text)
    )
    matches = sorted(
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + len(phrase.split())]) == phrase
    )
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc.doc_id, len(words), len(matches), first, last, labels


def test_matches_edited_notices_as_one_span_and_ignores_fragments(spark, any_limits):
    words = next(notice.text for notice in NOTICES if notice.label == "mit").split()
    edited = [*words[:7], "and", "freely", *words[7:15], *words[16:]]
    scattered = [
        f"{' '.join(words[n : n + 4])} {generate_text(n, 12)}"
        for n in range(0, len(words), 4)
    ]
    texts = [words, ["See:", *edited], words + words, words[:9], scattered, words[::-1]]
    docs_df = create_documents_df(
        spark, [Doc(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    spans = {
        row.doc_id: [
            (s.label, s.first_word, s.last_word, s.score) for s in row.license_spans
        ]
        for row in scan_licenses(docs_df).collect()
    }
    assert spans == {
        0: [("mit", 0, 28, 1.0)],
        1: [("mit", 1, 30, 28 / 30)],
        2: [("mit", 0, 28, 1.0), ("mit", 29, 57, 1.0)],
        3: [],
        4: [],
        5: [],
    }


def test_reports_all_overlapping_exact_matches(spark):
    docs_df = create_documents_df(spark, [Doc(1, "no no no no no no")])
    scanned_df = scan_licenses(
        docs_df, [LicenseTemplate("x", "no no no no", exact=True)]
    )
    assert [span.first_word for span in scanned_df.first().license_spans] == [0, 1, 2]
    assert_extra_columns_preserved(scanned_df, replaced=["license_spans"])


def test_rejects_template_shorter_than_ngram_size(no_docs):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(no_docs, [LicenseTemplate("gpl", "GPL v3")])


def test_empty_table(no_docs):
    assert scan_licenses(no_docs).collect() == []


def test_query_on_stored_and_edge_case_rows(spark, data_dir, tmp_path):
    texts = [
        "CC-BY-NC cc_by_nc, Apache\nLicense (Version 2.0); All rights reserved",
        "under the mit licensed, under the the mit license, apache license version 20",
        "under the MİT license, cc by nc, under the mit",
    ]
    docs = [
        *load_docs(data_dir),
        *EDGE_CASE_DOCS,
        *[Doc(None, text) for text in texts + texts],
    ]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.license_report(spark, str(tmp_path))
    rows = report_df.collect()
    assert Counter(row[:6] for row in rows) == Counter(map(base_report, docs))
    assert "all-rights-reserved,apache-2,cc-by-nc" in {row.labels for row in rows}
    assert all(row.score == bool(row.labels) for row in rows)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_executed_plan(report_df))
