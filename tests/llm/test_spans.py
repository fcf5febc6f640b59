"""Tests that substring extraction matches Python slicing."""

import random

from pyspark.sql.functions import col

from hyetal.llm.spans import CHUNK_LENGTH, substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table


def collect_parts(
    spark, cases: list[tuple[str | None, list[tuple[int, int]]]]
) -> list[list]:
    rows = [
        (doc_id, text, [start for start, _ in spans], [end for _, end in spans])
        for doc_id, (text, spans) in enumerate(cases)
    ]
    rows = table(
        spark, rows, "doc_id INT, text STRING, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
    )
    parts_col = substrings("text", col("starts"), col("ends")).alias("parts")
    results = collect_by_id(rows.select("doc_id", parts_col))
    return [results[doc_id]["parts"] for doc_id in range(len(cases))]


def test_spans_at_and_across_chunk_boundaries(spark):
    mixed_text = "".join(random.Random(0).choices("a😀\r\né ", k=3 * CHUNK_LENGTH))
    offsets = [
        max(0, n * CHUNK_LENGTH + delta) for n in range(5) for delta in (-1, 0, 1)
    ]
    spans = [(start, end) for end in offsets for start in offsets if start <= end]
    texts = [mixed_text, "a😀" * CHUNK_LENGTH, *EDGE_CASE_TEXTS[1:]]
    expected = [[text[start:end] for start, end in spans] for text in texts]
    assert collect_parts(spark, [(text, spans) for text in texts]) == expected


def test_handles_null_text_and_empty_span_list(spark):
    assert collect_parts(spark, [(None, [(0, 1)]), ("rain", [])]) == [[None], []]


def test_extracts_many_spans_from_long_text(spark):
    text = "".join(f"é{number:039}" for number in range(25_000))
    spans = [(start, start + 12) for start in range(30, len(text), 40)]
    assert collect_parts(spark, [(text, spans)]) == [
        [text[start:end] for start, end in spans]
    ]
