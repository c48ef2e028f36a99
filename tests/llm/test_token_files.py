import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from quotelake.llm import queries
from quotelake.llm.corpus import Corpus
from quotelake.llm.task_files import published_file
from quotelake.llm.token_files import TokenFileReader, read_documents, write_token_files
from quotelake.settings import SettingError
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    generate_text,
)

# "!" shares its token ID with the end-of-document token, so document boundaries cannot be inferred from token IDs.
TEXTS = [f"{generate_text(seed, seed % 25)}!" for seed in range(80)]


def read_token_ids(spark, token_dir):
    rows = sorted(read_documents(spark, token_dir).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    write_token_files(
        make_numbered_documents(spark, TEXTS),
        f"file:{output_dir}",
        encoder,
        8,
        batch_sequences=3,
        n_shards=4,
    )
    return output_dir


def test_documents_round_trip_in_id_order_across_sequences_batches_and_shards(
    spark, folder, plain_ids
):
    assert len(list(folder.glob("*.arrows"))) == 4
    assert read_token_ids(spark, str(folder)) == [
        (doc_id, plain_ids(text)) for doc_id, text in enumerate(TEXTS)
    ]


def test_reader_supports_zero_copy_random_access(folder, plain_ids):
    reader = TokenFileReader(str(folder))
    allocated_bytes = pa.total_allocated_bytes()
    sequences = [reader[index] for index in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert all(
        len(ids) == len(mask) == 8 and not ids.flags.owndata for ids, mask in sequences
    )
    unpadded_ids = np.concatenate([ids[np.asarray(mask)] for ids, mask in sequences])
    assert unpadded_ids.tolist() == list(chain.from_iterable(map(plain_ids, TEXTS)))
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_shard_is_standard_arrow_stream_of_fixed_size_lists(folder):
    table = pa.ipc.open_stream(folder / "tokens-00000.arrows").read_all()
    assert table["input_ids"].type == pa.list_(pa.uint16(), 8)
    assert table["attention_mask"].type == pa.list_(pa.bool_(), 8)


def test_writes_all_edge_case_rows(spark, encoder, plain_ids, tmp_path):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path), encoder, batch_sequences=64
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert read_token_ids(spark, str(tmp_path)) == [
        (doc_id, plain_ids(text)) for doc_id, text in sorted_rows
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_rows_are_distributed_across_shards_in_order(
    spark, encoder, plain_ids, tmp_path, doc_id
):
    docs = documents(spark, [(doc_id, text) for text in TEXTS])
    shards = write_token_files(docs, str(tmp_path), encoder, n_shards=4).collect()
    assert max(shard.n_documents for shard in shards) < len(TEXTS) / 3
    assert read_token_ids(spark, str(tmp_path)) == [
        (doc_id, plain_ids(text)) for text in sorted(TEXTS)
    ]


def test_empty_input_writes_empty_manifest(spark, encoder, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), encoder).count() == 0
    assert (
        read_token_ids(spark, str(tmp_path)) == []
        and len(TokenFileReader(str(tmp_path))) == 0
    )


def test_rejects_non_empty_output_directory(spark, encoder, folder):
    with pytest.raises(SettingError, match="not empty"):
        write_token_files(make_numbered_documents(spark, TEXTS), str(folder), encoder)


def test_reading_truncated_shard_raises(spark, encoder, tmp_path):
    shard = write_token_files(
        make_numbered_documents(spark, TEXTS),
        str(tmp_path),
        encoder,
        8,
        batch_sequences=3,
    ).first()
    path = tmp_path / shard.file
    path.write_bytes(path.read_bytes()[: shard.batch_offsets[-1]])
    with pytest.raises(PythonException, match="of its"):
        read_documents(spark, str(tmp_path)).collect()


def test_failed_task_publishes_no_file_and_retry_succeeds(tmp_path):
    path = tmp_path / "shard"
    with pytest.raises(KeyboardInterrupt), published_file(str(path)) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert not path.exists()
    with published_file(str(path)) as file:
        file.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_query_checksums_match_token_ids_of_each_document(spark, small_dir, plain_ids):
    expected, start = [], 0
    for row in Corpus(spark, small_dir).read("documents").orderBy("doc_id").collect():
        token_ids = np.array(plain_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, small_dir).collect()))
        == expected
    )
