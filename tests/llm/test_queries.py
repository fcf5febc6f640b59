"""Tests for the built-in corpus queries and pipeline, using synthetic text and fake credentials."""

import hashlib
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from hyetal.llm import queries
from hyetal.llm.tables import SCHEMAS, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose
from tests.rows import collect_sorted_rows, write_file


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def folder_of(tmp_path):
    def write_documents(texts: list[str | None]) -> str:
        rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
        write_file(
            tmp_path / "documents.parquet", SCHEMAS["documents"], rows + rows[-1:]
        )
        return str(tmp_path)

    return write_documents


def test_token_id_and_decoded_text_digests_match_reference(spark, folder_of):
    reference = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    for doc_id, *actual in collect_sorted_rows(
        queries.encode_and_decode(spark, folder_of(EDGE_CASE_TEXTS))
    ):
        text = EDGE_CASE_TEXTS[doc_id] or ""
        ids = reference.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(reference.decode(ids))
        assert actual == [len(ids), *digests, len(text.encode())]


def test_secret_counts_and_spans(spark, folder_of):
    secrets_df = queries.document_secrets(
        spark, folder_of(["é user=me token=0123456789abcdef", None])
    )
    strong_spans = "assign:10:32,hex:16:32"
    assert collect_sorted_rows(secrets_df)[:2] == [
        (0, 1, 0, 1, sha256(strong_spans), f"account:2:9,{strong_spans}"),
        (1, 0, 0, 0, sha256(""), ""),
    ]


def test_nearest_embeddings_match_brute_force(spark, small_inputs):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{small_inputs}/embeddings.parquet"), "vec_id", "embedding"
    )
    ids = [row[0] for row in rows]
    signs = np.array([row[1] for row in rows]) > 0
    expected = []
    for query_id, query_signs in zip(ids, signs, strict=True):
        if query_id % queries.QUERY_STRIDE == 0:
            neighbours = sorted(
                zip((signs != query_signs).sum(axis=1), ids, strict=True)
            )
            neighbours.remove((0, query_id))
            expected += [
                (query_id, rank, vec_id, distance)
                for rank, (distance, vec_id) in enumerate(neighbours[:10], 1)
            ]
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, small_inputs)) == expected
    )


def test_pipeline_deduplicates_filters_and_redacts_before_packing(spark, folder_of):
    clean_texts = [generate_prose(seed, 120) for seed in range(60)]
    text_with_secret = (
        f"{generate_prose(99, 50)} password=MadeUpValue123 {generate_prose(98, 50)}"
    )
    low_quality_texts = [
        " | ".join(generate_prose(seed, 60).split()) for seed in range(100, 110)
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 0),
        None,
        "",
        *low_quality_texts,
        text_with_secret,
    ]
    segments_df = corpus_pipeline.run_pipeline(spark, folder_of(texts))

    expected_texts = dict(enumerate(clean_texts)) | {
        len(texts) - 1: text_with_secret.replace("MadeUpValue123", "[REDACTED]")
    }
    reference = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    expected_ids = {
        doc_id: np.array([*reference.encode(text).ids, 1], "<u4")
        for doc_id, text in expected_texts.items()
    }
    packed_counts = dict.fromkeys(expected_texts, 0)
    for doc_id, start, length, checksum, *_ in collect_sorted_rows(segments_df):
        assert (start, checksum) == (
            packed_counts[doc_id],
            crc32(expected_ids[doc_id][start : start + length]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
