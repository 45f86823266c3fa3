"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64_intdigest

from shelfcast.llm import covering, jobs, simhash
from shelfcast.llm.components import connected_components
from tests.helpers import to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, evaluate_per_text, generate_text


def literal_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b\nc d e",
        generate_text(1),
        generate_text(2, 40_000),
        generate_text(3),
    ]
    actual = evaluate_per_text(spark, texts, simhash.fingerprint("text"))
    assert [value % 2**64 for value in actual] == list(map(literal_fingerprint, texts))


@pytest.mark.parametrize("n_bits", [7, 13, 21, 22, 32])
def test_every_bit_pattern_is_within_one_bit_of_an_anchor(n_bits):
    assert all(covering.CoveringCode(n_bits).flips_to_anchors(1))


@pytest.mark.parametrize(
    ("distance", "n_blocks", "anchor_rows"),
    [(4, 3, 4096), (4, 2, 4096), (4, 3, 5), (1, 3, 9), (7, 4, 50)],
)
def test_anchor_bucketing_preserves_connected_components(
    spark, distance, n_blocks, anchor_rows
):
    rng, fingerprints = random.Random(7), {0, 2**63, 2**64 - 1}
    for cluster_size in [2] * 300 + [80]:
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), rng.choice([distance, distance + 1, 1]))
            for _ in range(cluster_size - 1)
        ]
        fingerprints |= {
            centre,
            *[centre ^ sum(1 << bit for bit in bits) for bits in bit_flips],
        }
    signed = [value - 2**63 for value in fingerprints]
    expected_edges = [
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in signed])
    edges = covering.find_near_duplicate_edges(
        fingerprints_df, distance, n_blocks, anchor_rows
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, expected_edges
    )


def test_dense_cluster_is_spread_across_partitions_and_yields_few_edges(cramped_spark):
    cluster = [(sum(1 << bit for bit in bits),) for bits in combinations(range(60), 2)]
    edges_df = covering.find_near_duplicate_edges(
        make_df(cramped_spark, "fingerprint long", cluster), 4, max_anchor_rows=200
    )
    partition_sizes = [
        row["count"] for row in edges_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4 and sum(
        partition_sizes
    ) < 100 * len(cluster)


def test_connected_components_handles_chains_stars_and_cycles(cramped_spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, node) for node in range(300, 400)],
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    expected = find_connected_components(range(701), edges)
    roots = connected_components(
        make_df(cramped_spark, "a long, b long", [*edges, (None, 650)])
    ).collect()
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_corpus_groups_match_pairwise_comparison(spark, medium_dir):
    fingerprints = {
        row.doc_id: literal_fingerprint(row.text)
        for row in jobs.read_table(spark, medium_dir).collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    ]
    assert sorted(
        jobs.near_duplicate_groups(spark, medium_dir).drop("component_size").collect()
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (5, text_a),
        (4, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    rows += [(8, ""), (7, None)]
    deduplicated = to_records(
        simhash.drop_near_duplicates(make_df(spark, "doc_id long, text string", rows))
    )
    assert sorted(rows.index(tuple(row.values())) for row in deduplicated) == [
        1,
        3,
        5,
        7,
    ]
