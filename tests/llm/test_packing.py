import zlib

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.corpus import Corpus
from quotelake.llm.packing import pack_sequences
from quotelake.sources.task_metrics import measure_tasks
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    generate_text,
)


def unpack_documents(sequences_df, sequence_length):
    """Reconstruct documents from the boundary records, asserting that they cover each sequence without gaps or overlaps."""
    rows = sorted(sequences_df.collect(), key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert all(row.n_tokens == sequence_length for row in rows[:-1])
    unpacked_docs, token_ids = [], []
    for row in rows:
        tokens = np.frombuffer(row.input_ids, "<u4").tolist()
        offset = 0
        assert row.doc_ids == [segment.doc_id for segment in row.boundaries]
        for segment in row.boundaries:
            assert (segment.offset, segment.start) == (
                offset,
                len(token_ids),
            ) and segment.length > 0
            token_ids += tokens[offset : (offset := offset + segment.length)]
            if len(token_ids) == segment.doc_tokens:
                unpacked_docs.append((segment.doc_id, tuple(token_ids)))
                token_ids = []
        assert offset == row.n_tokens and tokens[offset:] == [0] * (
            sequence_length - offset
        )
    assert not token_ids
    return unpacked_docs


@pytest.mark.parametrize("length", [1, 7, 4096])
def test_packs_each_token_exactly_once_across_partition_and_window_boundaries(
    spark, encoder, plain_ids, length
):
    rows = [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(60)]
    sequences_df = pack_sequences(
        documents(spark, rows, n_partitions=7), encoder, length
    )
    assert bag(unpack_documents(sequences_df, length)) == bag(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in rows
    )


def test_packs_all_edge_case_rows(spark, encoder, plain_ids):
    unpacked_docs = unpack_documents(
        pack_sequences(make_edge_case_documents(spark), encoder, 1024), 1024
    )
    assert bag(unpacked_docs) == bag(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in EDGE_CASE_ROWS
    )


def test_preserves_order_of_sorted_input(spark, encoder):
    docs = make_numbered_documents(
        spark, [generate_text(seed, 9) for seed in range(40)]
    ).repartitionByRange(5, "doc_id")
    unpacked_docs = unpack_documents(
        pack_sequences(docs.sortWithinPartitions("doc_id"), encoder, 16), 16
    )
    assert [doc_id for doc_id, _ in unpacked_docs] == list(range(40))


@pytest.mark.parametrize(("n_tokens", "stored_tokens"), [(4, 4), (5, 16)])
def test_padding_is_optional_when_last_sequence_length_is_power_of_two(
    spark, encoder, n_tokens, stored_tokens
):
    (sequence,) = pack_sequences(
        make_numbered_documents(spark, [""] * n_tokens),
        encoder,
        16,
        pad_powers_of_two=False,
    ).collect()
    assert (sequence.n_tokens, len(sequence.input_ids)) == (n_tokens, 4 * stored_tokens)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack_sequences(documents(spark, []), encoder).collect() == []


def test_query_checksums_match_token_ids_of_each_segment(spark, small_dir, plain_ids):
    token_ids_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in Corpus(spark, small_dir).read("documents").collect()
    }
    segments = queries.packed_pieces(spark, small_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids_by_doc.values())
    )
    for segment in segments:
        expected = np.array(
            token_ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected),
            len(token_ids_by_doc[segment.doc_id]),
        )
        assert segment.offset + segment.length <= 1024


def test_shuffles_only_boundary_windows(spark, encoder):
    docs = spark.range(400, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('word ', 100) AS text"
    )
    task_metrics = measure_tasks(
        spark, lambda: pack_sequences(docs, encoder, 16).collect()
    )
    assert sum(task.shuffle_write_rows for task in task_metrics.collect()) <= 4 * 4
