import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cardsieve.llm import queries
from cardsieve.llm.arrays import Ragged, lengths_to_offsets
from cardsieve.llm.pfor import decode_blocks, encode_blocks
from cardsieve.llm.queries import BYTE_TOKENIZER
from cardsieve.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_token_ids,
    make_text,
    with_conflicting_columns,
)
from tests.rows import session_settings, collect_tuples


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32), st.integers(1, 700), st.integers(0, 32), st.floats(0.1, 100)
)
def test_pfor_round_trips_for_any_percentile(seed, count, bits, percentile):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    encoded, block_sizes = encode_blocks(values, percentile)
    assert block_sizes.sum() == len(encoded)
    assert (
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 50_000 + np.arange(128) % 8
    values[[3, 77]] = 2**32 - 1
    encoded, _ = encode_blocks(values, 90)
    assert encoded[:7] == (50_000).to_bytes(4, "little") + bytes([3, 2, 4])
    assert len(encoded) == 7 + 3 * 16 + 2 + 2 * 4 and encoded[55:57] == bytes([3, 77])
    assert len(encode_blocks(values, 100)[0]) == 7 + 32 * 16


def test_range_reads_use_block_index():
    values = np.random.default_rng(1).integers(50_000, size=1000).tolist()
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 90)
    for doc_id, token_ids in enumerate([values[:5], values[5:700], values[700:]]):
        writer.add(pa.array([doc_id]), Ragged.of_rows([token_ids]))
    writer.finish()
    # Corrupt the first block to verify that later blocks are read independently of it.
    content = b"\xff" * 40 + stream.getvalue().to_pybytes()[40:]
    token_file = TokenFile(pa.BufferReader(content))
    for start, stop in [(128, 256), (255, 257), (300, 300), (999, 1000), (130, 1000)]:
        assert token_file.ids(start, stop).tolist() == values[start:stop]
    with pytest.raises(IndexError):
        token_file.ids(990, 1001)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_documents_round_trip_in_id_order(spark, byte_tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(0, 80_000),
        *[make_text(seed, seed) for seed in range(60)],
    ]
    rows = [
        (-9, "twice"),
        (-9, "twice"),
        *[(i**3, text) for i, text in enumerate(texts)],
        (None, "no id"),
    ]
    output_dir = f"{tmp_path}/with space é"
    manifest_df = write_token_files(
        with_conflicting_columns(make_corpus_df(spark, rows[::-1])),
        output_dir,
        byte_tokenizer,
        end_id=2,
    )
    assert manifest_df.count() > 1
    # Simulate an orphaned file left by a failed task attempt.
    (tmp_path / "with space é" / "tokens-000000-lost.pfor").write_bytes(b"torn")

    token_ids = [[*reference_token_ids(BYTE_TOKENIZER, text), 2] for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )
    assert collect_tuples(read_token_files(spark, output_dir)) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_corpus_df(spark, rows), output_dir, byte_tokenizer, end_id=2
        )


def test_task_rolls_over_to_new_file_at_index_size_limit(
    spark, byte_tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardsieve.llm.token_files.MAX_INDEX_BYTES", 100)
    docs_df = make_corpus_df(spark, [(doc_id, "one") for doc_id in range(200)])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        manifest_df = write_token_files(
            docs_df, str(tmp_path), byte_tokenizer, end_id=2
        )
    assert max(collect_tuples(manifest_df, "n_documents")) == (6,)
    assert collect_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(doc_id, 2 * doc_id) for doc_id in range(200)]


def test_empty_corpus_writes_no_token_files(spark, byte_tokenizer, tmp_path):
    assert (
        write_token_files(
            make_corpus_df(spark, []), str(tmp_path), byte_tokenizer, end_id=2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_checksums_match_reference_token_ids(spark, small_data):
    rows = collect_tuples(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    token_ids = [
        np.array([*reference_token_ids(BYTE_TOKENIZER, text), 2], "<u4")
        for _, text in rows
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_tuples(queries.token_file_checksums(spark, small_data)) == list(
        expected
    )
