"""Apply a SentencePiece model's normalisation rules while tracking source byte offsets."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from hyetal.llm.batches import concat_ranges

SPACE = ord(" ")
# SentencePiece's marker for a space.
SPACE_MARK = "\u2581"

# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE, _USER_DEFINED = 2, 4
# Appended to a serialised model to disable its character map, dummy prefix and space collapsing.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0]
    + [_DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
)


class CharacterMap:
    """Precompiled normalisation rules: a byte-level double-array trie plus replacement strings.

    User-defined ``symbols`` take precedence over all rules and are copied unchanged.
    """

    def __init__(self, charsmap: bytes, symbols: Sequence[bytes] = ()):
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol = re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) != 0
        self._value = units & 0x7FFFFFFF
        self._strings = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._string_ends = np.flatnonzero(self._strings == 0)

    def apply(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalise UTF-8 with character offsets ``starts``, using leftmost-longest matching.

        Returns the output bytes, plus the source offset and output length of each consumed prefix.
        """
        match_lengths, replacement_offsets = self._longest_matches(source, starts)
        lengths = np.diff(starts, append=len(source))
        mapped_indices = np.flatnonzero(match_lengths)
        symbol_indices, symbol_lengths = self._symbol_matches(source, starts)
        match_lengths[symbol_indices] = symbol_lengths
        is_boundary = np.ones(len(starts), bool)
        for idx in np.flatnonzero(match_lengths > lengths):
            if is_boundary[idx]:
                is_boundary[
                    idx + 1 : np.searchsorted(starts, starts[idx] + match_lengths[idx])
                ] = False

        copy_from = starts.copy()
        string_starts = replacement_offsets[mapped_indices]
        copy_from[mapped_indices] = len(source) + string_starts
        lengths[mapped_indices] = (
            self._string_ends[np.searchsorted(self._string_ends, string_starts)]
            - string_starts
        )
        copy_from[symbol_indices], lengths[symbol_indices] = (
            starts[symbol_indices],
            symbol_lengths,
        )
        buffer = np.concatenate([source, self._strings])
        return (
            buffer[concat_ranges(copy_from, lengths * is_boundary)],
            starts[is_boundary],
            lengths[is_boundary],
        )

    def _symbol_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the character indices where symbols start and each longest match's byte length."""
        matches = self._symbol.finditer(source.tobytes()) if self._symbol else ()
        begins, ends = (
            np.array([match.span(1) for match in matches], np.int64).reshape(-1, 2).T
        )
        return np.searchsorted(starts, begins), ends - begins

    def _longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all starts at once, returning match lengths and replacement offsets."""
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active_indices = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(active_indices):
            positions = starts[active_indices] + depth
            byte = source.take(positions, mode="clip")
            nodes ^= byte
            has_transition = (self._label[nodes] == byte) & (positions < len(source))
            active_indices = active_indices[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes ^= self._children[nodes]
            match_lengths[active_indices[is_terminal]] = depth
            replacement_offsets[active_indices[is_terminal]] = self._value[
                nodes[is_terminal]
            ]
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model split into its normaliser and a ``segmenter`` for normalised text."""

    segmenter: bytes
    is_bpe: bool
    character_map: CharacterMap | None
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a ``.model`` file. Pieces must use the space marker as a prefix, as in most models."""
        fields = _fields(model_proto)
        trainer, normalizer = (
            _fields(fields.get(number, b"")) for number in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported."
            )
        charsmap = normalizer.get(_CHARACTER_MAP)
        return cls(
            segmenter=model_proto + _NO_NORMALIZATION,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            character_map=(
                CharacterMap(charsmap, _parse_user_symbols(model_proto))
                if charsmap
                else None
            ),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their source offsets, including a final end offset."""
        data = np.frombuffer(text, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        first_rewritten = len(text)
        if self.character_map:
            data, starts, lengths = self.character_map.apply(
                data, np.flatnonzero(is_char_start)
            )
            offset_map = np.repeat(starts, lengths)
            first_rewritten = starts[lengths != 1].min(initial=len(text))
        else:
            offset_map = np.maximum.accumulate(
                np.arange(len(data), dtype=np.int32) * is_char_start
            )
        offset_map = np.concatenate([offset_map, [len(text)]], dtype=np.int32)

        if self.squeeze_spaces:
            is_space = np.concatenate([[True], data == SPACE])
            extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
            data = np.delete(data, extra_spaces)
            offset_map = np.delete(offset_map, extra_spaces)
        data, offset_map = _replace_space_marks(data, offset_map)
        if self.squeeze_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            offset_map = offset_map[: length + 1]
        if self.dummy_prefix and len(data if self.squeeze_spaces else text):
            # Leading spaces fall outside all spans, but deleted characters map to the dummy prefix.
            data = np.concatenate([np.uint8([SPACE]), data])
            offset_map = np.concatenate(
                [np.int32([min(offset_map[0], first_rewritten)]), offset_map]
            )
        return data, offset_map


def _replace_space_marks(
    data: np.ndarray, offset_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace space markers with spaces so byte lengths agree, as the segmenter treats them alike."""
    marker = SPACE_MARK.encode()
    if marker not in data.tobytes():
        return data, offset_map
    positions = np.flatnonzero(
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    replaced = np.frombuffer(data.tobytes().replace(marker, b" "), np.uint8)
    return replaced, np.delete(
        offset_map, np.concatenate([positions + 1, positions + 2])
    )


def _parse_user_symbols(model_proto: bytes) -> list[bytes]:
    """Extract the user-defined symbols from a serialised model."""
    pieces = (
        _fields(value)
        for number, value in _iter_protobuf_fields(model_proto)
        if number == _PIECE
    )
    return [
        piece[_PIECE_TEXT]
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Map each field number in a protobuf message to its last value."""
    return dict(_iter_protobuf_fields(message))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
