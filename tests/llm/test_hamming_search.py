"""Test multi-index Hamming search against a brute-force reference."""

import random

import numpy as np
import pytest

from hyetal.llm import hamming_search
from hyetal.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.corpus import table
from tests.rows import collect_sorted_rows

CODES_SCHEMA = "id BIGINT, code BINARY"


def brute_force_search(
    queries: list[tuple], rows: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    expected = []
    for query_id, query_code in queries:
        distances = sorted(
            (
                (
                    int.from_bytes(query_code) ^ int.from_bytes(candidate_code)
                ).bit_count(),
                candidate_id,
            )
            for candidate_id, candidate_code in rows
            if len(candidate_code) == len(query_code)
            and not (exclude_self and candidate_id == query_id)
        )
        expected += [
            (query_id, rank, n, d) for rank, (d, n) in enumerate(distances[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(("exclude_self", "shard_rows"), [(True, 10**6), (False, 300)])
def test_neighbours_and_ties_match_brute_force(spark, exclude_self, shard_rows):
    rng = random.Random(0)
    codes = [
        rng.randbytes(width) for width in [8] * 600 + [3] * 200 + [1] * 50 + [16] * 3
    ]
    codes += [codes[0]] * 400
    rng.shuffle(codes)
    rows = list(enumerate(codes))
    queries = [row for row in rows if row[0] % 20 == 0 or len(row[1]) == 16]
    queries_df = table(spark, queries, CODES_SCHEMA)
    codes_df = table(spark, rows, CODES_SCHEMA)
    neighbours = find_nearest_codes(
        queries_df, codes_df, 7, exclude_self, shard_rows, block_queries=30
    )
    assert collect_sorted_rows(neighbours) == brute_force_search(
        queries, rows, 7, exclude_self
    )


def test_finds_close_neighbours_with_few_comparisons(monkeypatch):
    monkeypatch.setattr(hamming_search, "_STEP_SIZE", 50)
    rng = np.random.default_rng(0)
    centres = rng.integers(1 << 16, size=(2000, 4), dtype=np.uint16)
    flip_masks = 1 << rng.integers(16, size=(20_000, 4), dtype=np.uint16)
    codes = np.repeat(centres, 10, axis=0) ^ flip_masks
    index = MultiIndex(codes)
    row_indices, distances = index.search(centres[:50], 10)
    exact_distances = np.bitwise_count(centres[:50, None] ^ codes).sum(axis=2)
    assert (
        row_indices == np.argsort(exact_distances, axis=1, kind="stable")[:, :10]
    ).all()
    assert (distances == 4).all() and index.verified < 0.01 * exact_distances.size


def test_finds_code_at_maximum_hamming_distance():
    row_indices, distances = MultiIndex(np.uint16([[0xFFFF] * 2])).search(
        np.uint16([[0, 0]]), 3
    )
    assert (row_indices.tolist(), distances.tolist()) == ([[0]], [[32]])


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (1, b"\0"),
        (1, b"\0"),
        (2, b"\7"),
        (2, b"\1"),
        (3, None),
        (4, b""),
        (None, b"\0"),
    ]
    codes_df = table(spark, rows, CODES_SCHEMA)
    empty_df = table(spark, [], CODES_SCHEMA)
    assert collect_sorted_rows(find_nearest_codes(codes_df, codes_df)) == [
        (1, 1, 2, 1),
        (2, 1, 1, 1),
    ]
    assert find_nearest_codes(codes_df, empty_df).collect() == []
    assert find_nearest_codes(empty_df, empty_df).collect() == []


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0], [1.0] * 9]
    vectors_df = table(spark, enumerate(vectors), "n INT, vector ARRAY<FLOAT>")
    codes = [
        code
        for _, code in collect_sorted_rows(vectors_df.select("n", sign_code("vector")))
    ]
    assert codes == [None, b"", b"\x84", b"\xff\x80"]
