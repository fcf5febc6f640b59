"""Test I-Match fingerprints against reference term sets computed in plain Python."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col

from hyetal.llm.fingerprints import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_prose,
    table,
)
from tests.rows import make_df, collect_sorted_rows


def group_indices_by_value(values: list) -> set[frozenset[int]]:
    indices_by_value = defaultdict(set)
    for i, value in enumerate(values):
        indices_by_value[value].add(i)
    return set(map(frozenset, indices_by_value.values()))


def prints(spark, texts: list[str | None], lexicon) -> list[str]:
    rows = collect_by_id(compute_fingerprints(make_documents(spark, texts), lexicon))
    return [rows[doc_id]["fingerprint"] for doc_id in range(len(texts))]


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = make_df(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    return [
        value
        for _, value in collect_sorted_rows(
            pairs_df.select("n", fingerprint_similarity(col("a"), col("b")))
        )
    ]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, as_if_large):
    texts = [generate_prose(seed, 60) for seed in range(80)]
    texts += [f"THE {text} unheardof{n}" for n, text in enumerate(texts[:10])]
    texts += [" ".join(reversed(text.split() * 2)) for text in texts[10:20]]
    texts += [replace_random_words(text, 10, 0) for text in texts[20:30]]
    texts += ["the of", "of, the!", "the a", "", "?"]
    idf_range = math.log(4), math.log(len(texts) / 1.5)

    term_sets = [frozenset(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = {
        t
        for t, n in doc_freqs.items()
        if idf_range[0] <= math.log(len(texts) / n) <= idf_range[1]
    }
    expected = [
        terms & lexicon_terms if len(terms & lexicon_terms) >= 5 else terms
        for terms in term_sets
    ]

    lexicon = build_lexicon(make_documents(spark, texts), idf_range)
    assert lexicon.size == len(lexicon_terms)
    assert (
        group_indices_by_value(prints(spark, texts, lexicon))
        == group_indices_by_value(expected)
        >= {frozenset({0, 80})}
    )


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_prose(seed, 200) for seed in range(60)]
    variants = [
        replace_random_words(text, num_edits, 1)
        for num_edits in (0, 2, 20, 100)
        for text in texts
    ]
    fingerprints = prints(spark, variants, build_lexicon(make_documents(spark, texts)))
    other_fingerprints = fingerprints + fingerprints[1:60] + fingerprints[:1]
    similarities = compute_similarities(
        spark, list(zip(fingerprints[:60] * 5, other_fingerprints, strict=True))
    )
    identical, small_edit, medium_edit, large_edit, unrelated = np.reshape(
        similarities, (5, 60)
    ).mean(axis=1)
    assert (
        identical
        == 1
        > small_edit
        > 0.7
        > medium_edit
        > large_edit
        > 0.05
        > 0.01
        > unrelated
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    long_text = generate_prose(0, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} ending"]
    lexicon = build_lexicon(make_documents(spark, texts))
    fingerprints = prints(spark, texts, lexicon)
    assert len(set(fingerprints[:4])) == 1 and len(set(fingerprints[3:])) == len(
        fingerprints[3:]
    )
    duplicate_docs = table(
        spark, [(None, "one"), (None, "one"), (1, "one"), (1, "one")]
    )
    assert collect_sorted_rows(compute_fingerprints(duplicate_docs, lexicon)) == [
        (None, fingerprints[4]),
        (1, fingerprints[4]),
    ]


def test_similarity_matches_known_values(spark):
    pairs = [
        ("a-b--c-", "x-b--c-d"),
        ("a", "a"),
        ("a", "b-c"),
        ("-", "--"),
        ("a", None),
    ]
    assert compute_similarities(spark, pairs) == [0.5, 1.0, 0.0, 0.0, None]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert compute_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []
