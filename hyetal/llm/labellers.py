"""Heuristic labelling functions that vote on whether a text is prose. They overlap and are noisy."""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import zstandard

GOOD, ABSTAIN, BAD = 1, 0, -1


class _CharacterClasses(dict):
    """A lazily populated ``str.translate`` table that maps characters to their classes.

    ``A`` is an uppercase letter, ``a`` any other letter, ``0`` a digit, ``.`` prose punctuation,
    ``!`` an exclamation mark and ``#`` any other symbol.
    """

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if character.isspace():
            self[code_point] = " "
        elif category[0] in "LMN":
            self[code_point] = (
                "A" if category == "Lu" else "0" if category[0] == "N" else "a"
            )
        elif category[0] == "P" and character not in "#%&*@\\_{}":
            self[code_point] = "!" if character == "!" else "."
        else:
            self[code_point] = "#"
        return self[code_point]


_CLASSES = _CharacterClasses()


class TextProfile:
    """A text's ``words`` and word shape counts. For example, ``Rain,`` has the shape ``Aaaa.``."""

    def __init__(self, text: str):
        self.text = text
        self.words = text.lower().split()
        self.classes = text.translate(_CLASSES)
        self.shapes = Counter(self.classes.split())
        self.stutters = sum(map(eq, self.words, self.words[1:]))


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds ``measure``, where higher values mean lower quality.

    It votes good at or below ``good_to`` and bad at or above ``bad_from``. It abstains in between,
    and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextProfile], float]
    good_to: float
    bad_from: float
    min_words: int = 5

    def vote(self, profile: TextProfile) -> int:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        if len(profile.words) < self.min_words:
            return ABSTAIN
        value = self.measure(profile)
        return (
            GOOD
            if value <= self.good_to
            else BAD if value >= self.bad_from else ABSTAIN
        )


def word_shape_ratio(pattern: str) -> Callable[[TextProfile], float]:
    """Return a function that computes the fraction of words whose shape contains ``pattern``."""
    search = re.compile(pattern).search
    return lambda p: sum(p.shapes[shape] for shape in filter(search, p.shapes)) / len(
        p.words
    )


def _non_letter_ratio(profile: TextProfile) -> float:
    count = profile.classes.count
    return 1 - (count("a") + count("A")) / (len(profile.classes) - count(" "))


def _uppercase_ratio(profile: TextProfile) -> float:
    num_uppercase = profile.classes.count("A")
    return num_uppercase / max(1, num_uppercase + profile.classes.count("a"))


def _consecutive_repeat_ratio(profile: TextProfile) -> float:
    return profile.stutters / len(profile.words)


def _top_word_ratio(profile: TextProfile) -> float:
    return max(Counter(profile.words).values()) / len(profile.words)


def _local_repeat_ratio(profile: TextProfile) -> float:
    """Return the fraction of words that are repeats within non-overlapping ten-word windows."""
    words = profile.words
    return 1 - sum(len(set(words[i : i + 10])) for i in range(0, len(words), 10)) / len(
        words
    )


def _duplicate_bigram_ratio(profile: TextProfile) -> float:
    return 1 - len(set(pairwise(profile.words))) / (len(profile.words) - 1)


def _compression_savings(profile: TextProfile) -> float:
    data = profile.text.encode()
    return 1 - len(zstandard.compress(data, 1)) / len(data)


LABELLERS = (
    Labeller("words_with_symbols", word_shape_ratio("#"), 0.05, 0.25),
    Labeller("words_without_letters", word_shape_ratio("^[^aA]+$"), 0.1, 0.3),
    Labeller("runs_of_marks", word_shape_ratio("[.!#]{2}"), 0.05, 0.3),
    Labeller(
        "irregular_words",
        word_shape_ratio(r"^(?!\.?(A|A?a+(\.a+)?)\.{0,2}$)"),
        0.15,
        0.33,
    ),
    Labeller("non_letters", _non_letter_ratio, 0.08, 0.2),
    Labeller("capitals", _uppercase_ratio, 0.15, 0.5),
    Labeller("stutters", _consecutive_repeat_ratio, 0.08, 0.3),
    Labeller("near_repeats", _local_repeat_ratio, 0.18, 0.33, min_words=10),
    Labeller("top_word", _top_word_ratio, 0.15, 0.3, min_words=20),
    Labeller("repeated_pairs", _duplicate_bigram_ratio, 0.3, 0.7, min_words=20),
    Labeller("redundancy", _compression_savings, 0.65, 0.85, min_words=20),
)
