"""Cache tokenized words within a task, for vocabularies whose tokens never span words."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from hyetal.llm.batches import unpack_binary

_BYTES_PER_ENTRY = 130


class WordCache:
    """A cache of token ids by word, cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known: dict[str | bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self, words: pa.Array, encode_misses: Callable[[list], Iterable[list[int]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        cache = self._known
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

        misses = [word for word in distinct_words if word not in cache]
        packed = (
            [array("i", ids).tobytes() for ids in encode_misses(misses)]
            if misses
            else []
        )
        cache.update(zip(misses, packed, strict=True))
        self._bytes += (
            _BYTES_PER_ENTRY * len(misses)
            + sum(map(len, misses))
            + sum(map(len, packed))
        )

        ids_per_word = pa.array([cache[word] for word in distinct_words], pa.binary())
        return unpack_binary(ids_per_word.take(dict_encoded.indices), np.int32)
