import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.bitpacking import PackedFile, PackedWriter, pack, unpack
from millrace.llm.jobs import TOKENIZER_FILE, packed_document_tokens, read_table
from millrace.llm.token_shards import read_token_shards, write_token_shards
from millrace.llm.tokenizing import TextEncoder
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TEXT_SCHEMA = "doc_id long, text string"
EDGE_CASE_STRINGS = [
    *"aZ's.1 \t\n\x0b\x1c\x85\xa0\x00\x01\u0301Σİ中😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def reference_token_stream(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@given(st.integers(1, 32), st.data())
def test_pack_produces_little_endian_bitstream(width, data):
    ids = data.draw(st.lists(st.integers(0, 2**width - 1), max_size=30))
    packed = pack(np.array(ids, np.uint32), width)
    expected_bits = sum(value << width * i for i, value in enumerate(ids))
    assert packed == expected_bits.to_bytes(-(-len(ids) * width // 8), "little")
    assert unpack(packed, width, len(ids)).tolist() == ids


@given(st.lists(st.lists(st.integers(0, 2**17 - 1), max_size=20), max_size=8))
def test_packed_file_supports_random_access_by_document(documents):
    writer = PackedWriter(stream := io.BytesIO(), width=17, block_ids=8)
    for doc_id, ids in enumerate(documents):
        writer.append(
            pa.array([doc_id]), np.array([len(ids)]), np.array(ids, np.uint32)
        )
    writer.finish()
    packed = PackedFile(stream)
    assert [
        packed.document(doc_id).tolist() for doc_id in packed.doc_ids.to_pylist()
    ] == documents


def test_rejects_oversized_ids_and_incomplete_files():
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError):
        PackedFile(io.BytesIO(bytes(100)))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        lengths, ids = encoder.encode(pa.array(texts))
        assert (lengths.tolist(), ids.tolist()) == (
            [*map(len, expected)],
            sum(expected, []),
        )

    assert_token_ids_match()


def test_edge_case_rows_round_trip(no_broadcast, folder, tokenizer_file):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, generate_text(3, 150_000)),
        *[(4, "twice")] * 2,
    ]
    rows += [(doc_id, generate_text(doc_id, 40, "fr")) for doc_id in range(5, 120)]
    docs_df = with_conflicting_columns(table(no_broadcast, rows[::-1], TEXT_SCHEMA))
    manifest_df = write_token_shards(
        docs_df, folder, tokenizer_file, end_id=2, shard_tokens=500
    )
    assert manifest_df.count() > 10
    assert_rows(read_token_shards(folder), reference_token_stream(rows, tokenizer_file))
    with open(Path(folder.path, manifest_df.first().file), "rb") as stream:
        assert PackedFile(stream).width == 16
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, folder, tokenizer_file, end_id=2)


def test_empty_input_round_trips(spark, folder, tokenizer_file):
    write_token_shards(table(spark, [], TEXT_SCHEMA), folder, tokenizer_file, end_id=2)
    assert_rows(read_token_shards(folder), [])


def test_job_matches_reference_tokenizer(spark, sample_dir, tokenizer_file):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    stream = reference_token_stream(rows, tokenizer_file)
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in stream
    ]
    assert_rows(packed_document_tokens(spark, sample_dir), expected)
