import random

import numpy as np
import pytest

from kinreach.llm import set_links
from kinreach.llm.arrays import Lists, mix64, sizes_to_offsets
from kinreach.llm.jaccard_join import JaccardJoin
from kinreach.llm.partenum import PartEnum
from kinreach.llm.set_links import find_spanning_edges
from kinreach.llm.shingle_sets import build_signature_sets
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows


def make_corpus() -> list[tuple]:
    """Build loose and tight clusters, a transitive chain, texts at and just below the threshold, and shared boilerplate."""
    chain_words = prose(1, 400).split()
    boundary_words = prose(2, 80).split()
    texts = [apply_random_edits(prose(3, 150), seed, seed % 7) for seed in range(120)]
    texts += [
        apply_random_edits(prose(size, size), seed, 1 + size // 60)
        for size in range(10, 300, 29)
        for seed in range(3)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(boundary_words[:74]),
        " ".join(boundary_words[:60]).replace("a", "A"),
        " ".join(boundary_words[15:74]),
    ]
    texts += [f"{prose(4, 60)}\n{prose(500 + size, size)}" for size in range(0, 60, 2)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(spare=1),
        PartEnum(35),
        PartEnum(100),
        PartEnum(70, 5, 2),
        PartEnum(90, 1, 0),
    ],
)
def test_similar_sets_always_share_a_prefix_signature(scheme):
    rng, sets = random.Random(0), []
    for size in [*range(1, 20), 31, 32, 33, 60, 64, 70, 128, 150]:
        base = set(rng.sample(range(400), size))
        sets += [
            base ^ set(rng.sample([*base, *range(size)], rng.randint(0, size // 3 + 1)))
            for _ in range(12)
        ]
    values = mix64(
        np.array([value for elements in sets for value in elements], np.uint64) + 1
    )
    signatures = scheme.sign(Lists(values, sizes_to_offsets(list(map(len, sets)))))
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    prefixes = scheme.prefixes(
        signatures, counts[inverse].reshape(signatures.values.shape)
    )
    prefix_sets = [
        set(prefixes.values[prefixes.owner == set_index])
        for set_index in range(len(sets))
    ]
    similar_pairs = brute_force.links(sets, scheme.percent)
    assert len(similar_pairs) > 50 and all(
        prefix_sets[i] & prefix_sets[j] for i, j in similar_pairs
    )


def test_components_match_brute_force_with_edge_cases_and_clusters_larger_than_a_block(
    spark,
):
    rows = (
        make_corpus()
        + EDGE_CASE_ROWS
        + [LONG_ROW, (998, apply_random_edits(LONG_ROW[1], 0, 50))]
    )
    docs = with_extra_columns(documents(spark, rows), "component_id", "digest", "node")
    result = JaccardJoin(block_shingles=20_000).components(docs)
    assert set(result.columns) == {*docs.columns, "n_shingles"}
    assert_same_rows(
        result.select("doc_id", "n_shingles", "component_id"),
        brute_force.components(rows),
    )


def test_pairs_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = make_corpus()
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    ids = list(first_id_by_text.values())
    similarities = brute_force.links(
        [brute_force.shingles(text) for text in first_id_by_text]
    )
    pairs, members = JaccardJoin(block_shingles=5000).pairs(documents(spark, rows))
    assert 0.8 in similarities.values()
    assert_same_rows(
        pairs,
        [
            (*sorted([ids[i], ids[j]]), similarity)
            for (i, j), similarity in similarities.items()
        ],
    )
    assert_same_rows(
        members, [(doc_id, first_id_by_text[text]) for doc_id, text in rows]
    )


def test_large_cluster_yields_spanning_tree_and_boilerplate_yields_no_candidates(spark):
    near_duplicates = [f"{prose(1, 200)} ending{i}" for i in range(1000)]
    boilerplate_texts = [
        f"{prose(2, 60)} {prose(seed, 200)}" for seed in range(10, 300)
    ]
    sets = build_signature_sets(
        documents(spark, enumerate(near_duplicates + boilerplate_texts)), PartEnum(), 5
    )
    assert sets.filter("size(prefix) > 0").count() == len(near_duplicates)
    assert (
        find_spanning_edges(sets, PartEnum(), block_shingles=10_000).count()
        == len(near_duplicates) - 1
    )


def test_large_clusters_just_below_merge_threshold_yield_one_edge_per_duplicate(spark):
    texts = [
        f"{prose(1, 200)} {prose(cluster, 28)} ending{i}"
        for cluster in (2, 3, 4)
        for i in range(400)
    ]
    sets = build_signature_sets(documents(spark, enumerate(texts)), PartEnum(), 5)
    assert (
        find_spanning_edges(sets, PartEnum(), block_shingles=10_000).count()
        == len(texts) - 3
    )


@pytest.mark.parametrize("max_hubs", [2, 8])
def test_large_clusters_merge_via_single_edge_between_boundary_members(
    spark, monkeypatch, max_hubs
):
    monkeypatch.setattr(set_links, "MAX_HUBS", max_hubs)
    words = prose(1, 400).split()
    cluster_docs = [
        [*words[start : start + 200], f"ending{i}"]
        for start in (0, 26, 52, 78)
        for i in range(70)
    ]
    boundary_docs = [words[start : start + 200] for start in (4, 23, 65)]
    rows = list(enumerate(map(" ".join, cluster_docs + boundary_docs)))
    expected = brute_force.components(rows)
    assert len({component for *_, component in expected}) == 2
    result = JaccardJoin(block_shingles=8000).components(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_deduplicate_keeps_one_row_per_cluster_and_all_texts_without_words(spark):
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_ROWS, (5, prose(910, 61))]), "n_shingles"
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    expected = {*EDGE_CASE_ROWS, (5, prose(910, 61))} - {
        (905, "one\n"),
        (None, prose(910, 60)),
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
