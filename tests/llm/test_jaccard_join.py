"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hyetal.llm import exact_links
from hyetal.llm.chosen_path import SearchPlan, candidate_edges
from hyetal.llm.components import connected_components
from hyetal.llm.exact_links import overlaps
from hyetal.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_classes
from hyetal.llm.shingles import sketch
from hyetal.llm.tables import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_prose,
    table,
)
from tests.rows import make_df, collect_sorted_rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    texts: list[str | None], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
        }
        for w in tokenized
    ]
    edges = []
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            edges.append((a, b))
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(shingle_sets))
    return [
        (a, root, degrees[a])
        for a, root in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate exact and near duplicates, a transitive chain, shared passages and borderline pairs."""
    base_text = generate_prose(1, 200)
    passage = generate_prose(2, 60)
    long_text = generate_prose(3, 30_000)
    chain_words = generate_prose(4, 400).split()
    boundary_words = generate_prose(5, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        replace_random_words(long_text, 300, 0),
        replace_random_words(long_text, 3000, 1),
    ]
    texts += [base_text] * 40 + [
        replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(120)
    ]
    texts += [
        " ".join(chain_words[offset : offset + 150]) for offset in range(0, 250, 10)
    ]
    texts += [
        f"{passage} {generate_prose(seed, seed % 50)}" for seed in range(100, 200)
    ]
    texts += [" ".join(boundary_words[:length]) for length in (104, 84, 83)]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        jaccard_classes(make_documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_small_bucket_and_block_sizes_match_brute_force(spark, as_if_large):
    texts = make_near_duplicate_corpus()
    settings = JoinSettings(bucket_size=40, block_sets=25)
    assert collect_sorted_rows(
        jaccard_classes(make_documents(spark, texts), settings)
    ) == brute_force_clusters(texts)


def test_custom_shingle_size_and_threshold_with_empty_blocks(spark):
    texts = [
        replace_random_words(generate_prose(seed % 3, 40), seed % 9, seed)
        for seed in range(24)
    ]
    clusters = jaccard_classes(
        make_documents(spark, texts), JoinSettings(2, 0.45, block_sets=1)
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts, 2, 0.45)


def test_candidate_search_meets_target_recall_at_threshold(spark):
    word_lists = [generate_prose(seed, 54).split() for seed in range(1000)]
    docs = make_documents(
        spark, [" ".join(words[:n]) for words in word_lists for n in (54, 44)]
    )
    sketched = docs.withColumn("sketch", sketch("text", words=5, seed=0))
    shingle_sets = materialize(sketched.selectExpr("doc_id AS id", "sketch.*"))
    edges = set(
        collect_sorted_rows(
            candidate_edges(shingle_sets, SearchPlan.for_recall(0.9, 0.8))
        )
    )
    assert edges <= {(n + 1, n) for n in range(0, 2000, 2)} and 900 <= len(edges) < 1000


def test_higher_recall_requires_more_runs():
    plans = [SearchPlan.for_recall(recall, 0.8) for recall in (0.9, 0.99, 0.999)]
    assert plans[0].runs < plans[1].runs < plans[2].runs
    with pytest.raises(ValueError):
        SearchPlan.for_recall(1.0, 0.8)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (9, text),
        (9, text),
        (7, other_text),
        (7, other_text),
    ]
    docs = table(spark, rows + [(1, None), (2, ""), (None, text), (None, text)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, text), (None, text), (1, None), rows[1], (7, other_text)]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "row") == [
        (*row, "row") for row in expected
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    # exact_links is pickled by value, so any pairwise tile comparison in a task would now fail.
    monkeypatch.setattr(exact_links, "overlaps", None)
    original = generate_prose(1, 150)
    docs = make_documents(
        spark,
        [replace_random_words(original, 1, seed) for seed in range(5000)]
        + [original] * 2,
    )
    assert collect_sorted_rows(jaccard_classes(docs)) == [
        (doc_id, 0, 5001) for doc_id in range(5002)
    ]


def test_deduplication_matches_brute_force_with_large_cluster_core(spark):
    texts = make_near_duplicate_corpus()
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts), JoinSettings(block_sets=5)
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (n,) for n, root, _ in brute_force_clusters(texts) if n == root
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100, 120), 20)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *zip(range(8), range(1, 9)),
        *((99, n) for n in range(50, 90)),
    ]
    components = connected_components(
        make_df(spark, "id BIGINT, other BIGINT", [*edges, (30, 30)])
    )
    assert dict(collect_sorted_rows(components)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_overlaps_counts_rare_and_frequent_tokens():
    rng = np.random.default_rng(0)
    token_sets = [
        np.unique(rng.zipf(1.1, 30_000) % 20_000).astype(np.uint64) for _ in range(40)
    ]
    packed = pa.array([tokens.tobytes() for tokens in token_sets])
    expected = [
        [len(np.intersect1d(a, b, True)) for b in token_sets[15:]]
        for a in token_sets[:15]
    ]
    assert overlaps(packed[:15], packed[15:]).tolist() == expected
