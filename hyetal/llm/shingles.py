"""Build shingle sets (hashed word n-grams) and MinHash sketches from text."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, bit_count, lit
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hyetal.llm.batches import Kernel, apply_batched, run_start_mask
from hyetal.llm.tables import sanitize_text

# Number of MinHash permutations. A sketch stores the set's minimum shingle under each one. Two
# sets share that minimum with a probability equal to their Jaccard similarity.
SAMPLES = 128
SAMPLE_BYTES = 4
# Bits per sample in a b-bit MinHash signature, stored as bit planes of 64-bit words.
_BIT_PLANES = 4
_WORDS_PER_PLANE = SAMPLES // 64

_SKETCH_SCHEMA = "digest BINARY, tokens BIGINT, samples BINARY, signature ARRAY<BIGINT>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 18


def shingle_set(text: str, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word n-grams of length ``words``.

    Text is lowercased and split on whitespace. Shorter text, even if empty, yields one shingle.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    width = min(words, len(hashes))
    ngrams = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        ngrams = (ngrams ^ hashes[offset : offset + len(ngrams)]) * _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    ngrams.sort()
    return ngrams[run_start_mask(ngrams)]


def shingles(text: Column | str, words: int) -> Column:
    """Apply ``shingle_set`` to a text column, returning each set as a binary value."""

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(t, words).tobytes() for t in texts.to_pylist()], pa.binary()
        )

    return apply_batched(lambda: kernel, "BINARY", sanitize_text(text))


def similarity(text: Column | str, other: Column | str, words: int) -> Column:
    """Compute the exact Jaccard similarity of two texts, caching ``other`` as it often repeats."""

    def make_kernel() -> Kernel:
        cached_shingle_set = lru_cache(8)(lambda other: shingle_set(other, words))

        def compute_jaccard(text: str, other: str) -> float:
            left = shingle_set(text, words)
            right = cached_shingle_set(other)
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            return intersection_size / (len(left) + len(right) - intersection_size)

        return lambda pairs: pa.array(
            [compute_jaccard(*pair) for pair in pairs.to_pylist()]
        )

    return apply_batched(
        make_kernel, "DOUBLE", array(sanitize_text(text), sanitize_text(other))
    )


def sketch(text: Column | str, words: int, seed: int) -> Column:
    """Build a MinHash struct: ``digest``, ``tokens`` (set size), ``samples`` and ``signature``."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=(SAMPLES, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_minhash(hashes: np.ndarray) -> np.ndarray:
        low_bits = hashes.astype(np.uint32)
        step = max(1, _HASH_BATCH_SIZE // len(hashes))
        min_indices = [
            (multipliers[i : i + step] * low_bits).argmin(axis=1)
            for i in range(0, SAMPLES, step)
        ]
        return (hashes[np.concatenate(min_indices)] >> np.uint64(32)).astype(np.uint32)

    def kernel(texts: pa.Array) -> pa.Array:
        shingle_sets = [shingle_set(text, words) for text in texts.to_pylist()]
        samples = np.stack([compute_minhash(hashes) for hashes in shingle_sets])
        planes = (
            samples.astype(np.uint8)[:, None]
            >> np.arange(_BIT_PLANES, dtype=np.uint8)[:, None]
        )
        signatures = np.packbits(planes & 1).view(np.int64)
        offsets = np.arange(len(shingle_sets) + 1) * _BIT_PLANES * _WORDS_PER_PLANE
        fields = {
            "digest": pa.array(
                [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets]
            ),
            "tokens": pa.array([len(hashes) for hashes in shingle_sets]),
            "samples": pa.array([row.tobytes() for row in samples]),
            "signature": pa.ListArray.from_arrays(offsets, signatures),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return apply_batched(lambda: kernel, _SKETCH_SCHEMA, sanitize_text(text))


def signature_distance(left: Column, right: Column) -> Column:
    """Count the samples that differ between two signatures."""
    distance = lit(0)
    for word in range(_WORDS_PER_PLANE):
        diff_mask = lit(0)
        for i in range(word, _BIT_PLANES * _WORDS_PER_PLANE, _WORDS_PER_PLANE):
            diff_mask = diff_mask.bitwiseOR(left[i].bitwiseXOR(right[i]))
        distance += bit_count(diff_mask)
    return distance


def signature_distance_np(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise ``signature_distance`` between two signature matrices."""
    diff_bits = (left ^ right).view(np.uint64)
    diff_mask = diff_bits[:, :_WORDS_PER_PLANE]
    for plane in range(1, _BIT_PLANES):
        diff_mask = (
            diff_mask
            | diff_bits[:, plane * _WORDS_PER_PLANE : (plane + 1) * _WORDS_PER_PLANE]
        )
    return np.bitwise_count(diff_mask).sum(axis=1)
