"""Tests that packed sequences contain exactly the token IDs the tokenizers library produces."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hyetal.llm.packing import assemble_sequences, pack_documents
from hyetal.llm.tables import tokenizer_path
from hyetal.llm.token_ids import IdEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    collect_records,
    table,
)
from tests.rows import settings as session_settings
from tests.rows import collect_sorted_rows

VOCABULARY_PATH = tokenizer_path("word_bpe_49k.json")
END, PAD = 1, 70_000


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return IdEncoder(tokenizer_json, END), Tokenizer.from_str(tokenizer_json)


TEXT_STRATEGY = st.text(st.sampled_from("".join(EDGE_CASE_TEXTS[1:]))) | st.text(
    st.characters(max_codepoint=255)
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        TEXT_STRATEGY | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoders, texts):
    encoder, reference = encoders
    actual = encoder(pa.array(["passed over", *texts])[1:]).to_pylist()
    assert [unpack_ids(ids) for ids in actual] == [
        encode_with_reference(reference, text) for text in texts
    ]


def test_sequences_are_full_and_contain_each_document_once(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        *(generate_prose(seed, seed) for seed in range(60)),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        packed_df = pack_documents(
            make_documents(spark, texts), VOCABULARY_PATH, END, 64
        )
    sequences = collect_by_id(assemble_sequences(packed_df, PAD, 64), "sequence_id")

    ids_by_doc = defaultdict(list)
    for sequence_id in range(len(sequences)):
        ids = unpack_ids(sequences[sequence_id]["ids"])
        offset = 0
        for segment in sequences[sequence_id]["boundaries"]:
            assert (segment["offset"], segment["start"]) == (
                offset,
                len(ids_by_doc[segment["doc_id"]]),
            )
            ids_by_doc[segment["doc_id"]] += ids[offset : offset + segment["length"]]
            offset += segment["length"]
        assert offset == sequences[sequence_id]["n_tokens"] and ids[offset:] == [
            PAD
        ] * (64 - offset)
        assert offset == 64 or sequence_id == len(sequences) - 1

    reference = Tokenizer.from_file(VOCABULARY_PATH)
    assert ids_by_doc == {
        doc_id: encode_with_reference(reference, text)
        for doc_id, text in enumerate(texts)
    }
    for segment in collect_records(packed_df):
        assert (
            0
            < segment["length"]
            <= segment["doc_tokens"]
            == len(ids_by_doc[segment["doc_id"]])
        )


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_documents(
        table(spark, [(1, "rain"), (1, "rain"), (None, "rain")]),
        VOCABULARY_PATH,
        END,
        2,
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(make_documents(spark, []), VOCABULARY_PATH, END), PAD
        ).collect()
        == []
    )
