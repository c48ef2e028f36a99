import re

import pytest

from quotelake.llm import queries
from quotelake.llm.corpus import Corpus
from quotelake.llm.license_templates import NOTICE_TEXTS, LicenseTemplate
from quotelake.llm.licenses import scan_licenses
from quotelake.settings import SettingError
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    bag,
    collect_by_doc_id,
    documents,
    get_final_plan,
    make_numbered_documents,
    make_edge_case_documents,
    generate_text,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_license_matches(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for name, label in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_brute_force_search(spark, small_dir, tmp_path):
    texts = [
        "MIT license, mit_LICENSE and the Apache\nLicense; cc by cc-by CC cc BY",
        "gnu general public gnu general public license general public license",
        "gnu general x public license, gnu public general license, submit license, mit licenses",
        "mit\xa0license «mit license» mİt license apache—license",
        "cc",
        "",
        None,
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for corpus_dir in (str(tmp_path), small_dir):
        findings = queries.license_findings(spark, corpus_dir).collect()
        doc_rows = Corpus(spark, corpus_dir).read("documents").collect()
        assert bag(row[:6] for row in findings) == bag(
            expected_license_matches(row.doc_id, row.text) for row in doc_rows
        )
        assert all(
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            for row in findings
        )
        assert all(row.score == (1 if row.labels else 0) for row in findings)


def test_notice_matching_tolerates_insertions_deletions_and_substitutions(spark):
    notice = split_words(NOTICE_TEXTS["mit"])
    edited = [
        *notice[:8],
        "two",
        "more",
        *notice[8:20],
        "changed",
        *notice[21:30],
        *notice[33:],
    ]
    reordered = [*notice[24:], *notice[:24]]
    texts = [
        " ".join([generate_text(0, 10), *words, generate_text(1, 30)])
        for words in (edited, notice * 2, notice[:20], reordered)
    ]
    spans_by_doc = collect_by_doc_id(
        scan_licenses(
            make_numbered_documents(spark, texts),
            [LicenseTemplate("mit", NOTICE_TEXTS["mit"], 0.75)],
        ),
        "spans",
    )
    n_words = len(notice)
    assert [
        [(span.first_word, span.last_word, span.similarity) for span in spans]
        for spans in spans_by_doc
    ] == [
        [(10, 9 + len(edited), pytest.approx(1 - 6 / n_words))],
        [(10, 9 + n_words, 1), (10 + n_words, 9 + 2 * n_words, 1)],
        [],
        [],
    ]
    assert spans_by_doc[0][0].text == " ".join(edited)


def test_labels_each_notice_including_at_end_of_long_text(spark):
    texts = [*NOTICE_TEXTS.values(), f"{VERY_LONG_TEXT} {NOTICE_TEXTS['isc']}"]
    spans_by_doc = collect_by_doc_id(
        scan_licenses(make_numbered_documents(spark, texts)), "spans"
    )
    assert [{span.label for span in spans} for spans in spans_by_doc] == [
        {label} for label in [*NOTICE_TEXTS, "isc"]
    ]


def test_edge_case_rows_produce_one_row_per_distinct_id_and_text(spark):
    actual = [
        (row.doc_id, row.n_words, len(row.spans))
        for row in scan_licenses(make_edge_case_documents(spark)).collect()
    ]
    assert bag(actual) == bag(
        (doc_id, len(split_words(text)), 0) for doc_id, text in set(EDGE_CASE_ROWS)
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_plan_has_one_file_scan_and_uses_whole_stage_codegen_for_ngrams(
    spark, small_dir
):
    plan = get_final_plan(queries.license_findings(spark, small_dir))
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow", plan)
    assert plan.count("Generate") == len(re.findall(r"\*\(\d+\) Generate", plan))


@pytest.mark.parametrize(
    "templates",
    [[], [LicenseTemplate("none", "?!")], [LicenseTemplate("vague", "a b c", 0.1)]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(SettingError):
        scan_licenses(documents(spark, []), templates)
