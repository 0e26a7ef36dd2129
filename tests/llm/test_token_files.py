import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewatch.llm import encoding
from ratewatch.llm.bit_packing import required_bit_width, pack, unpack
from ratewatch.llm.encoding import Encoder, resolve_tokenizer_path
from ratewatch.llm.jobs import TOKENIZER, packed_token_report
from ratewatch.llm.token_files import read_token_files, write_token_files
from ratewatch.llm.token_shard import ShardReader, ShardWriter
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    to_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\x1c\x85\u00a0\u0301'sS1.~Σİé日😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_shard_bytes(ids, lengths):
    stream = io.BytesIO()
    writer = ShardWriter(stream, width=11, block_size=7)
    writer.add(
        [5, None, -1][: len(lengths)], np.array(ids, np.uint32), np.array(lengths)
    )
    writer.finish()
    return stream.getvalue()


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_bit_packing_is_little_endian_and_round_trips(width, numbers):
    values = [number % 2**width for number in numbers]
    expected_int = sum(value << width * i for i, value in enumerate(values))
    packed = pack(np.array(values, np.int64), width)
    assert packed == expected_int.to_bytes(-(-width * len(values) // 8), "little")
    assert unpack(packed, width, len(values)).tolist() == values


def test_bit_widths_are_minimal_and_enforced():
    assert [required_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_random_access_by_range_and_document():
    ids = list(range(2018, 2048))
    shard = ShardReader(io.BytesIO(make_shard_bytes(ids, [12, 0, 18])))
    assert shard.doc_ids.to_pylist() == [5, None, -1]
    assert [shard.document(i).tolist() for i in range(3)] == [ids[:12], [], ids[12:]]
    for stop in range(31):
        assert all(
            shard.ids(start, stop).tolist() == ids[start:stop]
            for start in range(stop + 1)
        )


def test_corruption_is_detected_and_isolated_to_its_block():
    shard_bytes = make_shard_bytes(range(30), [30])
    shard = ShardReader(io.BytesIO(b"\xff" + shard_bytes[1:]))
    assert shard.ids(7, 30).tolist() == list(range(7, 30))
    with pytest.raises(ValueError, match="damaged"):
        shard.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(shard_bytes[:-1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encodes_by_word
    ids, lengths = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_full_word_cache_does_not_affect_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 9000)
    encoder = Encoder(tokenizer.to_str())
    for text in (generate_text(300, seed) for seed in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


def test_sample_token_report_matches_reference(spark, sample_dir, tokenizer):
    expected, offset = Counter(), 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*encode_text(tokenizer, row["text"]), 1]
        expected[row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
        offset += len(ids)
    assert to_multiset(packed_token_report(spark, sample_dir)) == expected


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, awkward, session_conf, tmp_path, name
):
    with session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            awkward, tmp_path.as_uri(), resolve_tokenizer_path(name), 70_000
        )
    assert manifest_df.count() > 3
    (tmp_path / "00000000-00000-from-a-lost-executor.tokens").write_bytes(
        b"half a file"
    )

    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *encode_text(tokenizer, text), 70_000)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_large_partition_is_split_into_multiple_shards(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, LONG_TEXT)] * 6)
    path = resolve_tokenizer_path(TOKENIZER)
    manifest_df = write_token_files(
        documents_df, str(tmp_path), path, end_id=1, ids_per_file=9
    )
    # Each shard rolls over after its first batch, which holds at most four texts of this size.
    assert max(row.n_documents for row in manifest_df.collect()) == 4
    rows = (
        read_token_files(spark, str(tmp_path), as_bytes=True).orderBy("start").collect()
    )
    assert [row.start for row in rows] == [i * rows[0].n_tokens for i in range(6)]
    assert len({bytes(row.ids) for row in rows}) == 1


def test_empty_table_round_trips_and_overwrite_is_rejected(
    spark, no_documents, tmp_path
):
    write_token_files(no_documents, str(tmp_path), resolve_tokenizer_path(TOKENIZER), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            no_documents, str(tmp_path), resolve_tokenizer_path(TOKENIZER), 1
        )
