"""Detect license text in documents using conditional compression.

Candidate blocks are the text regions around license keywords. Each block is compressed without a
dictionary, then with each template as a raw Zstandard dictionary: the more it overlaps a template,
the more bytes are saved. The top-ranked templates are aligned with the block at word level, and a
match is accepted only if it has few edits and none changes the license terms. No shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from hyetal.llm.batches import apply_batched
from hyetal.llm.license_templates import TEMPLATES, LicenseTemplate
from hyetal.llm.tables import sanitize_text

KEYWORD_PATTERN = (
    r"licen[cs]e|copyright|permission|redistribut|warrant|liab|damage|reserved|public\W+domain"
    r"|creative\W+commons|\bcc\W+by\b|\bcc0\b"
)
# Number of templates, ranked by compression savings, to align with each block.
MAX_CANDIDATES = 8
# Maximum word-level edit distance, as a fraction of the template's word count.
MAX_EDIT_RATIO = 0.15

_FINDINGS_SCHEMA = (
    "ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, saved_bytes: BIGINT, "
    "similarity: DOUBLE, missing: ARRAY<STRING>, added: ARRAY<STRING>>>"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
}
# Words that distinguish one license from another or negate its terms.
_CRITICAL_WORDS = frozenset(
    "not no non never neither nor only except without commercial noncommercial "
    "lesser affero mit isc bsd apache mozilla gnu".split()
)
_CODE_BYTES = 4
# Zstandard skips match search in the last bytes of a block or dictionary, and stores a block
# uncompressed if the savings are small. These suffixes make even a three-word match detectable.
_PADDING = bytes(256)
_FILLER = b"\xff" * 16


class Finding(NamedTuple):
    """An accepted match, with the words ``missing`` from and ``added`` to the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


class Alignment(NamedTuple):
    """A word range ``[first, stop)`` that matches a template with edit distance ``edits``."""

    first: int
    stop: int
    edits: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
    winners: int = MAX_CANDIDATES,
    max_edit_ratio: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and ``findings`` in text order.

    Spans are in code points. Matching ignores case, punctuation, line breaks and comment markers.
    Overlapping findings are resolved by coverage score, with ties going to the first found. Every
    template must contain a match for the keyword regex ``cues``. Duplicate rows and null ids are
    preserved, and documents with no license text, including empty ones, get empty arrays.
    """
    margin = max(_max_keyword_distance(template, cues) for template in templates)
    findings = apply_batched(
        lambda: _LicenseScanner(
            templates, cues, 2 * margin + 20, winners, max_edit_ratio
        ),
        _FINDINGS_SCHEMA,
        sanitize_text(),
    )
    licenses = sort_array(array_distinct("findings.license")).alias("licenses")
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", licenses, "findings"
    )


def align(template: list[str], words: list[str]) -> Alignment:
    """Find the first span of ``words`` with the minimum edit distance to ``template``."""
    vocab = {word: word_id for word_id, word in enumerate(template)}
    word_ids = np.array([vocab.get(word, -1) for word in words])
    positions = np.arange(len(words) + 1)
    cost = np.zeros((len(template) + 1, len(words) + 1), np.int32)
    for row, word in enumerate(template, 1):
        prev_row = cost[row - 1]
        cost[row, 0] = row
        cost[row, 1:] = np.minimum(
            prev_row[1:] + 1, prev_row[:-1] + (word_ids != vocab[word])
        )
        cost[row] = np.minimum.accumulate(cost[row] - positions) + positions

    stop = int(cost[-1].argmin())
    row = len(template)
    column = stop
    missing = []
    added = []
    while row:
        current_cost = cost[row, column]
        if column and template[row - 1] == words[column - 1]:
            row, column = row - 1, column - 1
        elif column and current_cost == cost[row, column - 1] + 1:
            column -= 1
            added.append(words[column])
        elif current_cost == cost[row - 1, column] + 1:
            row -= 1
            missing.append(template[row])
        else:
            row, column = row - 1, column - 1
            missing.append(template[row])
            added.append(words[column])
    return Alignment(column, stop, int(cost[-1, stop]), missing[::-1], added[::-1])


class _TemplateDictionary:
    """A tokenised license template and a compressor that uses it as its dictionary."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = [_spelling(word) for word in _WORD.findall(template.text)]
        self.compressor = _build_compressor(_encode_words(self.words))


class _LicenseScanner:
    """Per-task kernel that scans batches of texts for licenses."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: str,
        margin: int,
        winners: int,
        max_edit_ratio: float,
    ):
        self._dictionaries = [_TemplateDictionary(template) for template in templates]
        self._plain = _build_compressor(None)
        self._cues = re.compile(cues, re.IGNORECASE)
        self._margin = margin
        self._winners = winners
        self._max_change = max_edit_ratio
        self._longest = (
            int((1 + max_edit_ratio) * max(len(d.words) for d in self._dictionaries))
            + 1
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        has_keyword = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(has_keyword).to_pylist():
            findings[row] = self._scan(texts[row].as_py())
        words_type = pa.list_(pa.string())
        int_type = pa.int64()
        types = (
            pa.string(),
            int_type,
            int_type,
            int_type,
            pa.float64(),
            words_type,
            words_type,
        )
        return pa.array(
            findings, pa.list_(pa.struct(zip(Finding._fields, types, strict=True)))
        )

    def _scan(self, text: str) -> list[Finding]:
        candidates = [
            finding for block in self._blocks(text) for finding in self._findings(block)
        ]
        is_covered = np.zeros(len(text), bool)
        selected = []
        for finding in sorted(candidates, key=_coverage_score, reverse=True):
            if not is_covered[finding.start : finding.end].any():
                is_covered[finding.start : finding.end] = True
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield word blocks around keywords, splitting long regions with a full template of overlap."""
        regions: list[list[int]] = []
        for keyword in self._cues.finditer(text):
            start = max(0, keyword.start() - self._margin)
            end = keyword.end() + self._margin
            if regions and start <= regions[-1][1]:
                regions[-1][1] = end
            else:
                regions.append([start, end])
        for start, end in regions:
            words = list(_WORD.finditer(text, start, end))
            for block_start in range(
                0, max(1, len(words) - self._longest), self._longest
            ):
                yield words[block_start : block_start + 2 * self._longest]

    def _findings(self, block: list[re.Match]) -> Iterator[Finding]:
        """Yield the best accepted match, then repeat on the words before and after it."""
        pending = [(block, [_spelling(word[0]) for word in block])]
        while pending:
            block, words = pending.pop()
            accepted = []
            for dictionary in self._rank(words):
                match = align(dictionary.words, words)
                edit_ratio = match.edits / len(dictionary.words)
                if edit_ratio <= self._max_change and not _changes_license_terms(match):
                    span = block[match.first].start(), block[match.stop - 1].end()
                    (saved_bytes,) = self._savings(
                        words[match.first : match.stop], [dictionary]
                    )
                    details = 1 - edit_ratio, match.missing, match.added
                    accepted.append(
                        (
                            Finding(dictionary.license, *span, saved_bytes, *details),
                            match,
                        )
                    )
            if accepted:
                finding, match = max(
                    accepted, key=lambda pair: _coverage_score(pair[0])
                )
                yield finding
                sides = slice(match.first), slice(match.stop, None)
                pending += [(block[side], words[side]) for side in sides if words[side]]

    def _rank(self, words: list[str]) -> list[_TemplateDictionary]:
        """Return the top templates, ranked by bytes saved per template word."""
        savings = self._savings(words, self._dictionaries)
        scores = np.divide(
            savings, [len(dictionary.words) for dictionary in self._dictionaries]
        )
        top_indices = np.argsort(-scores, kind="stable")[: self._winners]
        return [self._dictionaries[idx] for idx in top_indices if savings[idx] > 0]

    def _savings(
        self, words: list[str], dictionaries: list[_TemplateDictionary]
    ) -> list[int]:
        """Return the bytes each dictionary saves over compressing ``words`` without one."""
        content = _encode_words(words) + _PADDING
        baseline_size = len(self._plain.compress(content))
        return [
            baseline_size - len(d.compressor.compress(content)) for d in dictionaries
        ]


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=12,
        chain_log=12,
    )
    if dictionary is None:
        return zstandard.ZstdCompressor(compression_params=params)
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + _FILLER, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _encode_words(words: list[str]) -> bytes:
    """Hash words to fixed-width codes so that savings reflect shared words, not shared characters."""
    return b"".join(crc32(word.encode()).to_bytes(_CODE_BYTES) for word in words)


def _spelling(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)


def _changes_license_terms(match: Alignment) -> bool:
    """Return whether a critical word differs or a version number is missing."""
    is_version_missing = any(word[0].isdigit() for word in match.missing)
    return is_version_missing or not _CRITICAL_WORDS.isdisjoint(
        match.missing + match.added
    )


def _coverage_score(finding: Finding) -> float:
    return (finding.end - finding.start) * finding.similarity**2


def _max_keyword_distance(template: LicenseTemplate, cues: str) -> int:
    """Return the maximum distance from any template character to its nearest keyword."""
    prefix, *gaps = re.split(f"(?:{cues})", template.text, flags=re.IGNORECASE)
    if not gaps:
        raise ValueError(
            f"A template of {template.license} holds no cue, and would be missed."
        )
    return max(len(prefix), len(gaps[-1]), *(len(gap or "") // 2 + 1 for gap in gaps))
