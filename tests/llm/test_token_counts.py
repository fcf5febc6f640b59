"""Tests for per-document token counts in flat token files with known document lengths."""

import numpy as np
import pytest

from hyetal.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import table
from tests.rows import collect_sorted_rows

EOS_TOKEN_ID = 0x0102
COLUMNS = "ordinal", "start", "n_tokens", "terminated"


def write(path, lengths: list[int], dtype: str, tail: int = 0) -> list[tuple]:
    """Write documents containing the EOS bytes at unaligned offsets and return the expected rows."""
    ids = [
        token
        for length in lengths
        for token in [0x0201] * (length - 1) + [EOS_TOKEN_ID]
    ]
    np.array(ids + [7] * tail, dtype).tofile(path)
    counts = lengths + [tail] * bool(tail)
    return [
        (n, sum(counts[:n]), count, n < len(lengths)) for n, count in enumerate(counts)
    ]


@pytest.mark.parametrize(
    ("dtype", "block"), [("<u2", 1), ("<u2", 8), (">u4", 13), ("<u4", 10**6)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, dtype, block):
    (folder := tmp_path / "odd name 100%" / "below").mkdir(parents=True)
    expected = {
        "a.bin": write(folder / "a.bin", [1, 1, 6, 8, 9, 100, 1, 2], dtype),
        "b+c.bin": write(folder / "b+c.bin", [8, 3], dtype, tail=21),
        "d.bin": write(folder / "d.bin", [], dtype, tail=16),
        "empty.bin": write(folder / "empty.bin", [], dtype),
    }
    (folder / "notes.txt").write_text("not tokens")
    counts_df = count_tokens(
        list_token_files(spark, str(folder.parent)), EOS_TOKEN_ID, dtype, block
    )
    actual = [
        (path.rpartition("/")[2], *values)
        for path, *values in collect_sorted_rows(counts_df, "path", *COLUMNS)
    ]
    assert actual == [(name, *row) for name, rows in expected.items() for row in rows]


def test_counts_long_document_once_when_file_is_listed_twice(
    spark, tmp_path, as_if_large
):
    expected = write(path := tmp_path / "a.bin", [5, 300_000, 2], "<u2")
    path.write_bytes(path.read_bytes() + b"\x02")
    file_rows = [(str(path), path.stat().st_size)] * 2 + [(None, 4), ("/nowhere", None)]
    files_df = table(spark, file_rows, "path STRING, length BIGINT")
    assert (
        collect_sorted_rows(
            count_tokens(files_df, EOS_TOKEN_ID, block_tokens=4096), *COLUMNS
        )
        == expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).collect()
        == []
    )
