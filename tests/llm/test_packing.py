"""Tests that every token is packed exactly once, into a near-minimal number of sequences."""

import math
import zlib

import numpy as np
import pandas as pd
import pytest

from cardsift.llm import packing, queries
from cardsift.llm.tokenization import tokenize
from cardsift.plans.staging import local_table
from tests.frames import read_pandas_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, reference_token_ids


def reference_chunks(rows, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, ids[4 * start : 4 * (start + capacity)])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 1)) for doc_id, text in rows
        )
        for start in range(0, len(ids) // 4, capacity)
    ]


def count_contiguous_sequences(packed_pdf: pd.DataFrame, capacity: int) -> int:
    sorted_pdf = packed_pdf.fillna({"length": 0}).sort_values(["offset", "length"])
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pdf.offset + sorted_pdf.length == ends
    ).all() and ends.max() <= capacity
    return packed_pdf.sequence_id.nunique()


def test_best_fit_picks_tightest_bin_and_breaks_ties_by_oldest():
    bin_ids, offsets = packing.pack_best_fit([6, 7, 7, 3, 3, 4, 1], capacity=10)
    assert bin_ids.tolist() == [0, 1, 2, 1, 2, 0, 6]
    assert offsets.tolist() == [0, 0, 0, 7, 7, 6, 0]


def test_underfilled_bins_are_merged_across_groups(spark, any_lookup):
    schema = "length int, item string, bin string, offset string"
    chunks_df = local_table(spark, [(1, "x", "x", "x")] * 96, schema)
    packed_pdf = packing.pack_pieces(
        chunks_df, capacity=100, group_size=12, fan_in=2
    ).toPandas()
    assert count_contiguous_sequences(packed_pdf, 100) == 1 and len(packed_pdf) == 96
    assert list(packed_pdf) == ["length", "item", "bin", "sequence_id", "offset"]


def test_many_groups_pack_close_to_the_lower_bound(spark):
    lengths = (
        np.random.default_rng(0).lognormal(3, 1, 3000).clip(1, 128).astype(int).tolist()
    )
    chunks_df = local_table(spark, zip([*lengths, None, 0]), "length long")
    packed_pdf = packing.pack_pieces(
        chunks_df, capacity=128, group_size=200, fan_in=4
    ).toPandas()
    assert len(packed_pdf) == 3002
    assert count_contiguous_sequences(packed_pdf, 128) <= 1.01 * math.ceil(
        sum(lengths) / 128
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 511), (2, "a " * 512)]
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(tokenize(documents(spark, rows), 1), 512), 512
    )
    count_contiguous_sequences(packed_df.toPandas(), 512)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:3],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_chunks(rows, 512))


def test_accepts_empty_input_and_rejects_out_of_range_lengths(spark):
    assert (
        packing.pack_pieces(local_table(spark, [], "length long"), 10).collect() == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            local_table(spark, [(11,), (-1,), (10,)], "length long"), 10
        )


def test_sample_corpus_packs_close_to_the_lower_bound(spark, small_dir):
    packed_pdf = queries.packed_pieces(spark, small_dir).toPandas()
    chunks = reference_chunks(
        read_pandas_table(small_dir, "documents")[["doc_id", "text"]].values, 4096
    )
    expected = [
        [*chunk_key, len(ids) // 4, zlib.crc32(ids)] for *chunk_key, ids in chunks
    ]
    assert sorted(packed_pdf.iloc[:, :5].values.tolist()) == sorted(expected)
    assert (
        count_contiguous_sequences(packed_pdf, 4096)
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )
