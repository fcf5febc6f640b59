"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

_SYLLABLES = "ka lo mi ren tu sha vo pel dra ni os ül é gan".split()
_COMMON_WORDS = "the of and to in is a it on as".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  two  words  ",
    "▁marked ▁▁ spaces▁",
    "ＦＵＬＬ ｗｉｄｔｈ ﬁx ① ㍿ ｶﾞ ẹ́ ́ Å İ ΣΑΣ ß µ",
    "𓀀𓀁 😀 雨が降る no break　wide​zero\x85next\x1cfile",
    "nul\x00byte \x01\x7f � ﻿",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "It's they'RE 'll don't. 12,345.67 a.b,c?! (x) -- ...",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row path group part key sketch spans findings quality keep count lot votes term terms "
    "position block section start end ids letters matches goes text_hash id_hash _salt a.b"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences from a few frequent stop words and many rare synthetic words."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, data: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    data = make_df(spark, schema, data).repartition(3)
    return data.withColumns(
        {
            name: lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in data.columns
        }
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    rows = collect_records(df)
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
