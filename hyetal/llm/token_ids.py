"""Encode text as packed little-endian uint32 token ids using a ``tokenizers`` vocabulary."""

import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hyetal.llm.batches import pack_binary
from hyetal.llm.word_cache import WordCache

ID_BYTES = 4
CACHE_BYTES = 128 << 20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]*)")
_PROBE_TEXT = f" It's  12\tof {_LATIN_LETTERS},\nAs?! b.,;:!? -\r\nend\f\v"


class IdEncoder:
    """Encodes each text as one binary value of ids plus ``end_id``, adding no other special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, text is encoded word by word
    with caching. Plain words are passed directly to the model, since normalization and
    pre-tokenization would take several times as long. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = self._tokenizer.model
        self._merged = lru_cache(1 << 16)(
            lambda text: [token.id for token in model.tokenize(text)]
        )
        self._spelling = [self._spelt(chr(code)) for code in range(0x100)]
        self._by_word = bool(getattr(model, "end_of_word_suffix", None)) and self._ids(
            _PROBE_TEXT
        ) == [
            token_id
            for word in _PROBE_TEXT.split()
            for token_id in self._word_ids(word)
        ]
        self._cache = WordCache(CACHE_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            ids, offsets = self._cache.encode(
                words.values, partial(map, self._word_ids)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            ids, offsets = self._cache.encode(texts, partial(map, self._ids))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype("<u4")
        return pack_binary(terminated_ids, offsets + np.arange(len(offsets)))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return self._merged(match[1].translate(self._spelling)) + self._merged(
                match[2]
            )
        return self._ids(word)

    def _spelt(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        if normalizer := self._tokenizer.normalizer:
            character = normalizer.normalize_str(character)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            character = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(character)
            )
        return character
