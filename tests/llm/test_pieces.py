"""Tests that token IDs, spans and decoded text match the SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hyetal.llm import pieces
from hyetal.llm.tables import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    collect_records,
    table,
)

MODEL_PATH = tokenizer_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a protobuf field with a three-byte length. Append it to override a model's value."""
    size = len(payload)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + payload
    )


def without_byte_fallback(model: bytes) -> bytes:
    """The model less its 256 byte pieces, so that it has unknown pieces."""
    first_offset = model.index(b"<0x00>") - 4
    last_offset = model.index(b"<0xFF>") - 4
    no_fallback = encode_protobuf_field(2, bytes([0x98, 0x02, 0]))
    return (
        model[:first_offset]
        + model[last_offset + 2 + model[last_offset + 1] :]
        + no_fallback
    )


def with_symbols(model: bytes, *symbols: str) -> bytes:
    """Return the model with the given user-defined symbols appended."""
    for symbol in map(str.encode, symbols):
        model += encode_protobuf_field(
            1, encode_protobuf_field(1, symbol) + bytes([3 << 3, 4])
        )
    return model


def build_model_variants() -> dict[str, bytes]:
    """Build models that vary the normaliser, user-defined symbols, byte fallback and model type."""
    base_model = Path(MODEL_PATH).read_bytes()

    def with_normalizer(rule_name: str, **options: bool) -> bytes:
        normalizer = SentencePieceNormalizer(
            rule_name=rule_name, escape_whitespaces=True, **options
        )
        return base_model + encode_protobuf_field(
            3, normalizer.serialized_normalizer_spec()
        )

    nfkc_model = with_normalizer(
        "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    )
    return {
        "identity": base_model,
        "squeezed": nfkc_model,
        "folded": with_normalizer(
            "nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False
        ),
        "symbols": with_symbols(
            nfkc_model, "ＦＵ", "ＦＵＬ", "ＬＬ", "ﬁx", "㍿", "ｶ", "<|endoftext|>"
        ),
        "unknown pieces": without_byte_fallback(nfkc_model),
        "unigram": nfkc_model + encode_protobuf_field(2, bytes([3 << 3, 1])),
    }


def encode_with_reference(
    processor: SentencePieceProcessor, text: str
) -> dict[str, list[int]]:
    encoded_pieces = processor.encode_as_proto(text).pieces
    columns = {"ids": "id", "begins": "begin", "ends": "end"}
    return {
        name: [getattr(piece, field) for piece in encoded_pieces]
        for name, field in columns.items()
    }


@pytest.fixture(scope="module", params=list(build_model_variants()))
def encoders(request):
    model = build_model_variants()[request.param]
    encoder = pieces.PieceEncoder(pieces.Vocabulary(model), add_end=False)
    return encoder, SentencePieceProcessor(model_proto=model)


def test_ids_and_spans_match_reference_for_edge_cases(encoders):
    encoder, reference = encoders
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_prose(1, 300)]
    assert encoder(pa.array(texts)).to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("".join(EDGE_CASE_TEXTS[1:]))) | st.text(), min_size=1
    )
)
def test_ids_and_spans_match_reference_for_arbitrary_text(encoders, texts):
    encoder, reference = encoders
    assert encoder(pa.array(texts)).to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]


def test_spans_index_text_before_normalisation(spark, tmp_path):
    (path := tmp_path / "mapped.model").write_bytes(build_model_variants()["squeezed"])
    text = "  ｒａｉｎ   ﬁeld "
    (row,) = collect_records(
        make_documents(spark, [text]).select(
            pieces.encode("text", str(path)).alias("e")
        )
    )
    spans = zip(row["e"]["begins"], row["e"]["ends"], strict=True)
    assert [text.encode()[start:end].decode() for start, end in spans] == [
        "ｒａｉｎ",
        "   ﬁeld",
        "",
    ]


def test_encode_decode_round_trip_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 1000)
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 400_000), "x" * 50_000, "one"]
    encoded_df = make_documents(spark, texts).withColumn(
        "ids", pieces.encode("text", MODEL_PATH)["ids"]
    )
    rows = collect_by_id(
        encoded_df.select(
            "doc_id", "ids", pieces.decode("ids", MODEL_PATH).alias("decoded")
        )
    )
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_eos=True)
        assert (rows[doc_id]["ids"], rows[doc_id]["decoded"]) == (
            ids,
            reference.decode(ids),
        )


def test_decode_skips_null_ids(spark):
    ids_df = table(
        spark, [(0, None), (1, []), (2, [None, 624])], "doc_id BIGINT, ids ARRAY<INT>"
    )
    decoded = collect_by_id(
        ids_df.select("doc_id", pieces.decode("ids", MODEL_PATH).alias("text"))
    )
    assert [decoded[doc_id]["text"] for doc_id in range(3)] == ["", "", "one"]


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    round_trip = pieces.decode(pieces.encode("text", MODEL_PATH)["ids"], MODEL_PATH)
    assert invalid_df.select(round_trip).first()[0] == "a�b"
    assert make_documents(spark, []).select(round_trip).collect() == []


def test_rejects_model_with_whitespace_as_suffix():
    suffix_model = Path(MODEL_PATH).read_bytes() + encode_protobuf_field(
        2, bytes([0xC0, 0x01, 1])
    )
    with pytest.raises(ValueError, match="start of a piece"):
        pieces.Vocabulary(suffix_model)
