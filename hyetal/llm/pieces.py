"""SentencePiece encoding and decoding, with source byte offsets for each token.

Text is normalised with the model's precompiled character map, recording the source offset of each
output byte. The normalised text is then tokenised, and cumulative token lengths are mapped back to
source offsets. Neither encoding nor decoding needs a shuffle.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from hyetal.llm.batches import Kernel, apply_batched, pack_binary, lengths_to_offsets
from hyetal.llm.piece_model import SPACE, SPACE_MARK, PieceModel
from hyetal.llm.tables import sanitize_text
from hyetal.llm.word_cache import WordCache

ENCODING_SCHEMA = "ids ARRAY<INT>, begins ARRAY<INT>, ends ARRAY<INT>"
CACHE_BYTES = 32 << 20


def encode(text: Column | str, model_path: str, add_end: bool = True) -> Column:
    """Encode text as a struct of token ``ids`` and byte spans, as SentencePiece does without sampling.

    Token ``i`` covers bytes ``[begins[i], ends[i])`` of the original UTF-8. If one character
    produces several tokens, the last gets its span and the others get empty spans, as does the
    EOS token. Null or empty text yields only the EOS token.
    """
    model_proto = Path(model_path).read_bytes()
    vocabulary = Vocabulary(model_proto)
    return apply_batched(
        lambda: PieceEncoder(vocabulary, add_end), ENCODING_SCHEMA, sanitize_text(text)
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode token ids with SentencePiece, skipping null ids and treating a null array as empty."""
    model_proto = Path(model_path).read_bytes()
    return apply_batched(
        lambda: _build_decoder(model_proto),
        "STRING",
        coalesce(ids, array().cast("array<int>")),
    )


def round_trip(text: Column | str, model_path: str) -> Column:
    """Return the ``encode`` struct with an extra ``decoded`` field holding the ``decode`` output.

    This shows what information tokenisation loses. It uses one Python worker per task, whereas
    calling the two functions separately uses two.
    """
    model_proto = Path(model_path).read_bytes()
    vocabulary = Vocabulary(model_proto)

    def make_kernel() -> Kernel:
        encoder = PieceEncoder(vocabulary, add_end=True)
        decoder = _build_decoder(model_proto)

        def kernel(texts: pa.Array) -> pa.Array:
            ids, begins, ends = encoder(texts).flatten()
            return pa.StructArray.from_arrays(
                [ids, begins, ends, decoder(ids)], ["ids", "begins", "ends", "decoded"]
            )

        return kernel

    return apply_batched(
        make_kernel, f"{ENCODING_SCHEMA}, decoded STRING", sanitize_text(text)
    )


def _build_decoder(model_proto: bytes) -> Kernel:
    processor = SentencePieceProcessor(model_proto=model_proto)
    return lambda rows: pa.array(
        [
            processor.decode(row.values.drop_null().to_numpy().tolist()) or ""
            for row in rows
        ],
        pa.string(),
    )


class Vocabulary:
    """Model metadata computed once on the driver and sent to each task."""

    def __init__(self, model_proto: bytes):
        self.model = PieceModel.parse(model_proto)
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        lengths = [len(piece.encode()) for piece in pieces]
        self.lengths = np.where(processor.is_byte(ids), 1, lengths).astype(np.int32)
        # BPE merges cannot cross a word boundary unless a piece spans one. Other model types
        # accumulate floating-point scores, so a word's tokens may depend on the preceding words.
        self.by_word = self.model.is_bpe and not any(
            " " in p.lstrip(" ") for p in pieces
        )


class PieceEncoder:
    """Per-task encoder that caches word encodings across batches."""

    def __init__(self, vocabulary: Vocabulary, add_end: bool):
        self._vocabulary = vocabulary
        self._add_end = add_end
        self._segmenter = SentencePieceProcessor(model_proto=vocabulary.model.segmenter)
        self._cache = WordCache(CACHE_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalized, offset_maps = zip(
            *map(self._vocabulary.model.normalize, raw_texts), strict=True
        )
        codes, row_offsets = self._encode(normalized)
        is_unknown = codes < 0
        ids = np.where(is_unknown, self._segmenter.unk_id(), codes)
        lengths = np.where(is_unknown, -codes, self._vocabulary.lengths[ids])

        # Each offset map has one extra trailing entry, which the EOS token consumes.
        ids = np.insert(ids, row_offsets[1:], self._segmenter.eos_id())
        begins = np.concatenate(offset_maps)[
            lengths_to_offsets(np.insert(lengths, row_offsets[1:], 1))[:-1]
        ]
        eos_indices = row_offsets[1:] + np.arange(len(raw_texts))
        ends = np.roll(begins, -1)
        ends[eos_indices] = begins[eos_indices]

        columns = [ids, begins, ends]
        if self._add_end:
            row_offsets = row_offsets + np.arange(len(row_offsets))
        else:
            columns = [np.delete(column, eos_indices) for column in columns]
        list_arrays = [
            pa.ListArray.from_arrays(row_offsets, column) for column in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "begins", "ends"])

    def _encode(
        self, normalized: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ``_segment`` output for all texts and each text's offset in it."""
        data = np.concatenate(normalized)
        text_starts = lengths_to_offsets(list(map(len, normalized)))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._vocabulary.by_word:
            is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        codes, offsets = self._cache.encode(
            pack_binary(data, word_starts), self._segment
        )
        return codes, offsets[np.searchsorted(word_starts, text_starts)]

    def _segment(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's ids. Unknown tokens vary in size, so they hold their negated byte length."""
        unk_id = self._segmenter.unk_id()
        encoded = self._segmenter.encode(words, num_threads=1)
        for word, ids in zip(words, encoded, strict=True):
            if unk_id in ids:
                for idx, piece in enumerate(
                    self._segmenter.encode_as_pieces(word.decode())
                ):
                    if ids[idx] == unk_id:
                        ids[idx] = -len(piece.replace(SPACE_MARK, " ").encode())
        return encoded
