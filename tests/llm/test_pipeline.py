import pytest

import corpus_pipeline
from quotelake.llm.corpus import TABLE_SCHEMAS
from tests.llm.texts import (
    bag,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

# The toxic term and the benchmark item are synthetic.
BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 130)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} yurk yurk" for doc_id in range(200, 220)
}
EDGE_CASE_DOCS = {
    300: None,
    301: "12 345",
    302: CLEAN_DOCS[10],
    303: apply_random_edits(CLEAN_DOCS[11], 0, 1),
    304: f"{generate_text(304, 60)} {BENCHMARK_ITEM}",
    # This toxic document has a smaller ID than its clean near-duplicate, but is filtered out before deduplication.
    1: f"{CLEAN_DOCS[12]} yurk yurk",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "xx", None, None)
            for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items()
        ],
        "labels": [
            (doc_id, None, int(doc_id in TOXIC_DOCS))
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for table_name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[table_name]).coalesce(
            2
        ).write.parquet(f"{base_dir}/{table_name}.parquet")
    return str(base_dir)


def test_packs_only_clean_documents(spark, corpus_dir, plain_ids):
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    } == CLEAN_DOCS.keys()
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(plain_ids(text)) for text in CLEAN_DOCS.values()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_returns_unchanged_subset_of_input(spark, corpus_dir, name, stage):
    docs = make_edge_case_documents(spark)
    filtered_df = stage(spark, docs, corpus_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert bag([]) < bag(filtered_df) <= bag(docs)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        documents(spark, []).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
