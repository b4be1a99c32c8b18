"""Tests that cached tokenization matches the library and token shards round-trip exactly."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cardsift.llm import queries, token_files, varbyte
from cardsift.llm.tokenization import WordCache, tokenize
from cardsift.sources.folders import Folder
from tests.frames import read_pandas_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_token_ids,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aZJ's.,!$'\")<|> \n\x0b\x1c\x85 ̸́̌İΣß1😀",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def cache():
    return WordCache(corpus.tokenizer())


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)
def test_word_cache_matches_reference_token_ids(cache, text):
    assert cache.encode([text.encode()]).to_pylist() == [
        reference_token_ids(text, 0)[:-4]
    ]


def test_word_cache_matches_uncached_encoding_for_low_code_points(cache):
    texts = [f"a{chr(code)}{chr(code)}b {chr(code)}.".encode() for code in range(0x600)]
    assert cache.encode([*texts, b"a\xff b"]) == cache.encode_whole(
        [*texts, b"a\xff b"]
    )


def test_whitespace_preserving_tokenizer_bypasses_word_cache(spark, cache):
    tokenizer_name = "byte_bpe_50k.json"
    text = "Spaces  matter,\nand so does Case."
    assert cache.is_exact()
    tokens_df = tokenize(
        documents(spark, [(1, text)]), 7, corpus.get_tokenizer_path(tokenizer_name)
    )
    assert tokens_df.first().ids == reference_token_ids(text, 7, tokenizer_name)


def test_varbyte_encodes_expected_control_and_data_bytes():
    control, data = varbyte.encode(np.array([0, 5, 0x0102, 0x01020304]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [5, 2, 1, 4, 3, 2, 1]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([0, 255, 256, 65535, 65536]))
)
def test_varbyte_round_trips_uint32_values(values):
    values += [0] * (-len(values) % varbyte.GROUP)
    assert varbyte.decode(*varbyte.encode(np.array(values))).tolist() == values


def test_edge_case_rows_round_trip_through_multiple_shards(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n * 37 % 101 - 50, generate_text(n, n)) for n in range(100)],
        *[(7, "same")] * 50,
    ]
    folder = Folder(spark, str(tmp_path / "with space"))
    token_files.write_tokens(
        tokenize(documents(spark, rows), 2), folder, shard_tokens=3_000
    )
    actual = sorted(
        token_files.read_tokens(folder).collect(), key=lambda row: row.start
    )

    expected = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    manifest = folder.read_document(token_files.MANIFEST)
    counts = Counter(
        np.frombuffer(b"".join(ids for _, ids in expected), "<u4").tolist()
    )
    assert manifest["id_of_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("*/*.bin")]
    assert (
        len(sizes) == len(manifest["shards"]) > 3 and sum(sizes) < 1.5 * counts.total()
    )


def test_shards_are_balanced_despite_skewed_lengths_and_duplicates(spark, tmp_path):
    rows = [(n, "a " * (99 if n < 10 else 1)) for n in range(260)] + [(260, "a")] * 250
    folder = Folder(spark, str(tmp_path))
    token_files.write_tokens(
        tokenize(documents(spark, rows), 2), folder, shard_tokens=200
    )
    shards = folder.read_document(token_files.MANIFEST)["shards"]
    assert [shard["n_tokens"] for shard in shards] == [200] * 10


def test_rejects_overwrites_and_corrupt_shards(spark, tmp_path):
    tokens_df = tokenize(documents(spark, [(1, generate_text(1, 99))]), 2)
    folder = Folder(spark, str(tmp_path))
    token_files.write_tokens(tokens_df, folder)
    with pytest.raises(FileExistsError):
        token_files.write_tokens(tokens_df, folder)
    (shard_path,) = tmp_path.glob("*.bin")
    # Deliberately corrupt the shard: truncate it mid-block, then to zero bytes.
    for size, expected_error in ((60, "damaged"), (0, "manifest lists")):
        shard_path.write_bytes(shard_path.read_bytes()[:size])
        with pytest.raises(PythonException, match=expected_error):
            token_files.read_tokens(folder).collect()


def test_empty_input_round_trips(spark, tmp_path):
    token_files.write_tokens(
        tokenize(documents(spark, []), 2), Folder(spark, str(tmp_path))
    )
    assert token_files.read_tokens(Folder(spark, str(tmp_path))).collect() == []


def test_sample_corpus_is_indexed_in_doc_id_order(spark, small_dir):
    expected, start = [], 0
    for doc in (
        read_pandas_table(small_dir, "documents").sort_values("doc_id").itertuples()
    ):
        ids = reference_token_ids(doc.text, 2)
        expected.append((doc.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(queries.token_file_index(spark, small_dir).collect()) == expected
