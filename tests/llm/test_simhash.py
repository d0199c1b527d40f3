"""Test SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gridframe.llm import queries
from gridframe.llm.components import connected_components
from gridframe.llm.hamming_join import hamming_links, popcount_point
from gridframe.llm.simhash import drop_near_duplicates
from tests.llm.corpus import split_on_whitespace, lower_ascii, random_text
from tests.support import create_df, sort_nulls_last, collect_sorted_rows


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_bits=4):
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def flip_bits(rng, value, n_bits, among=64):
    value ^= sum(1 << bit for bit in rng.sample(range(among), n_bits))
    return (value + 2**63) % 2**64 - 2**63


def make_fingerprint_df(spark, values):
    return create_df(spark, "fingerprint long", [(value,) for value in values])


def assert_same_components(spark, values, max_bits, **options):
    values = sorted(set(values))
    edges_df = hamming_links(make_fingerprint_df(spark, values), max_bits, **options)
    roots = dict(collect_sorted_rows(connected_components(edges_df)))
    expected = [
        values[root_index] for root_index in reference_components(values, max_bits)
    ]
    assert [roots.get(value, value) for value in values] == expected
    return edges_df


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, corpus):
    fingerprints = [reference_fingerprint(doc.text) for doc in corpus.docs]
    groups = list(
        zip(reference_components(fingerprints), (doc.doc_id for doc in corpus.docs))
    )
    min_doc_ids = dict(reversed(sort_nulls_last(groups)))
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[g])
        for fp, (g, doc_id) in zip(fingerprints, groups)
    ]
    assert collect_sorted_rows(
        queries.group_near_duplicates(spark, corpus.folder)
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize("max_bits, segment_bits", [(4, 2), (4, 8), (6, 4)])
def test_hamming_join_components_match_brute_force(
    spark, settings, max_bits, segment_bits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(max_bits)
    values = [0, -1, -(2**63), *(flip_bits(rng, 0, 32) for _ in range(300))]
    for _ in range(1200):
        values.append(
            flip_bits(rng, rng.choice(values), rng.choice([max_bits, max_bits + 1]))
        )
    assert_same_components(spark, values, max_bits, segment_bits=segment_bits)


def test_large_cluster_is_tiled_without_quadratic_edge_count(spark):
    rng = random.Random(0)
    dense_cluster = [flip_bits(rng, 0, rng.randrange(8), among=13) for _ in range(4000)]
    # Segments 01 and 10 have equal popcounts, so these share a cell in every grid but rarely match.
    collisions = [
        sum(rng.choice([1, 2]) << 2 * s for s in range(18)) for _ in range(1000)
    ]
    edges_df = assert_same_components(
        spark, dense_cluster + collisions, 4, tile_rows=150
    )
    assert edges_df.count() < 100 * len(set(dense_cluster))


def test_embedding_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    rng = random.Random(0)
    df = make_fingerprint_df(
        spark, [flip_bits(rng, 0, rng.randrange(65)) for _ in range(100)]
    )
    rows = collect_sorted_rows(df.select("fingerprint", popcount_point(8)))
    for (a, point_a), (b, point_b) in zip(rows, rows[1:]):
        counts = [
            [(value >> shift & 255).bit_count() for shift in range(0, 64, 8)]
            for value in (a, b)
        ]
        manhattan = np.abs(np.subtract(*counts)).sum()
        assert ((point_a ^ point_b) % 2**64).bit_count() == manhattan
        assert manhattan <= ((a ^ b) % 2**64).bit_count()


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7000, 7000),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(create_df(spark, "a long, b long", edges))
        )
    )
    star_roots = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert roots == dict.fromkeys(range(1, 100), 0) | star_roots


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = random_text(0, 3000)
    text_b = random_text(1, 50)
    text_c = random_text(2, 50)
    rows = [
        (7, long_text, "a"),
        (5, long_text + " more", "a"),
        (None, long_text.upper(), "a"),
    ]
    rows += [(7, text_b, "a"), (7, text_b, "a"), (7, text_b, "b")]
    rows += [(None, text_c, "a"), (None, text_c, "a"), (2, None, "a"), (3, " ", "a")]
    docs_df = create_df(spark, "doc_id long, text string, `odd.name` string", rows)
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert [row[:2] for row in deduplicated] == [
        (2, None),
        (5, long_text + " more"),
        (7, text_b),
        (None, text_c),
    ]
