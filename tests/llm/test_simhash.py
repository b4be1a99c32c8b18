"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardsift.llm import components, golay, queries, simhash
from cardsift.llm.components import connected_components, build_forest_edges
from cardsift.plans.staging import local_table
from tests.frames import read_pandas_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - width + 1) if words else 0)
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_components(fingerprints, names, max_distance: int = 3) -> list:
    """Return the minimum name in each fingerprint's connected component, comparing all pairs."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(names)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def generate_bit_masks(n_bits: int, max_set_bits: int) -> np.ndarray:
    subsets = [
        bits
        for size in range(max_set_bits + 1)
        for bits in combinations(range(n_bits), size)
    ]
    return np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    ).view(np.int64)


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    errors = generate_bit_masks(23, 3)
    assert sorted(golay.compute_syndromes(errors)) == list(range(2048))
    rows, indices = golay.find_nearby_codeword_indices(errors)
    assert (
        np.bincount(rows).tolist()
        == np.where(np.bitwise_count(errors) < 3, 1, 6).tolist()
    )
    assert set(rows[indices == 0]) == set(range(2048))


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_bucket_key(seed):
    variants = np.random.default_rng(seed).integers(
        -(2**63), 2**63
    ) ^ generate_bit_masks(64, 3)
    shares_key = np.zeros(len(variants), bool)
    for rows, keys in simhash.generate_bucket_keys(variants):
        shares_key[rows[np.isin(keys, keys[rows == 0])]] = True
    assert shares_key.all()


@pytest.mark.parametrize(("max_distance", "tile_size"), [(3, 8), (2, 512)])
def test_dense_cluster_components_match_brute_force(
    spark, many_partitions, max_distance, tile_size
):
    rng = np.random.default_rng(0)
    flip_masks = 1 << rng.choice(63, 22, replace=False)
    fingerprints = np.unique(
        -7 ^ ((rng.random((500, 22)) < 0.25) * flip_masks).sum(axis=1)
    )
    fingerprints_df = local_table(spark, zip(fingerprints.tolist()), "fingerprint long")
    edges_df = simhash.find_spanning_edges(fingerprints_df, max_distance, tile_size)
    roots = dict(connected_components(edges_df).collect())
    expected = reference_components(
        fingerprints.view(np.uint64), fingerprints, max_distance
    )
    assert [roots.get(value, value) for value in fingerprints] == expected
    assert 1 < len(set(expected)) < len(fingerprints)


def test_retried_task_emits_same_edges_regardless_of_row_order(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rows = [(node, [int(rng.integers(node))]) for node in range(1, 200)]
    forward_df, reversed_df = (
        build_forest_edges(
            local_table(
                session, ordered_rows, "node long, parents array<long>"
            ).coalesce(1),
            "node",
            components._merge_components,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert sorted(forward_df.distinct().collect()) == sorted(
        reversed_df.distinct().collect()
    )


def test_long_chain_forms_one_component(spark, many_partitions, any_lookup):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (1001, 1000)
    ]
    roots_df = connected_components(local_table(spark, edges, "node long, parent long"))
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 300), 0) | {1001: 1000}


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    docs_pdf = read_pandas_table(sample_dir, "documents")
    actual = queries.near_duplicates(spark, sample_dir).toPandas().set_index("doc_id")
    fingerprints = [reference_fingerprint(text) for text in docs_pdf.text]
    assert actual.fingerprint[docs_pdf.doc_id].tolist() == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert actual.component_id[docs_pdf.doc_id].tolist() == reference_components(
        fingerprints, docs_pdf.doc_id
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "Two WORDS"), (2, "two\x0bwords "), (3, "É"), (4, "é")]
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    roots = [
        9001,
        9001,
        9001,
        9004,
        9005,
        9006,
        9007,
        9007,
        9008,
        9008,
        None,
        9001,
        1,
        1,
        3,
        4,
    ]
    expected = [
        (n, reference_fingerprint(text), root) for (n, text), root in zip(rows, roots)
    ]
    assert sort_rows(
        (n, bits % 2**64, root) for n, bits, root in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, any_lookup):
    text = generate_text(1, 5000)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (7, text), (5, text + " more"), (None, text)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 6, 8, 9, 10)] + [
        (5, text + " more")
    ]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        documents(spark, expected).collect()
    )


def test_deduplication_preserves_unhashable_map_column(spark, any_lookup):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b c")]).selectExpr(
        "*", "map('a', 1) as tags"
    )
    assert [row.tags for row in simhash.drop_near_duplicates(docs_df).collect()] == [
        {"a": 1}
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        simhash.find_spanning_edges(local_table(spark, [], "fingerprint long"), 4)
