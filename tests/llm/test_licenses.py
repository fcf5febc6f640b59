"""Tests for detecting license text embedded in synthetic prose."""

import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hyetal.llm.license_templates import FULL_TEXTS, TEMPLATES, LicenseTemplate
from hyetal.llm.licenses import align, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
)
from tests.rows import collect_sorted_rows


def embed_in_prose(text: str, seed: int = 0) -> str:
    return f"{generate_prose(seed, 150)}\n{text}\n{generate_prose(seed + 1, 150)}"


def scan_texts(spark, texts: list[str | None], **options) -> list[dict]:
    rows = collect_by_id(scan_licenses(make_documents(spark, texts), **options))
    return [rows[doc_id] for doc_id in range(len(texts))]


def test_each_template_matches_only_its_own_license(spark):
    commented = [textwrap.indent(textwrap.fill(t.text, 60), " * ") for t in TEMPLATES]
    texts = [t.text for t in TEMPLATES] + [
        embed_in_prose(text, seed) for seed, text in enumerate(commented)
    ]
    for row, template in zip(scan_texts(spark, texts), TEMPLATES * 2, strict=True):
        (finding,) = row["findings"]
        assert (finding["license"], finding["similarity"]) == (template.license, 1.0)
        assert finding["saved_bytes"] > 0


def test_candidate_ranking_matches_exhaustive_alignment(spark):
    texts = [
        embed_in_prose(" ".join(t.text for t in TEMPLATES[offset::9]), offset)
        for offset in range(9)
    ]
    assert scan_texts(spark, texts) == scan_texts(spark, texts, winners=len(TEMPLATES))


def test_reports_exact_word_diff_and_span(spark):
    reworded = (
        FULL_TEXTS["MIT"]
        .replace("any person", "anybody")
        .replace("merge,", "merge, eat,")
    )
    text = "😀 " + embed_in_prose(reworded)
    ((finding,),) = (row["findings"] for row in scan_texts(spark, [text]))
    assert (finding["missing"], finding["added"]) == (
        ["any", "person"],
        ["anybody", "eat"],
    )
    assert text[finding["start"] : finding["end"]] == reworded.strip().removesuffix(".")


def test_ignores_altered_terms_and_non_license_text(spark):
    texts = [
        FULL_TEXTS["MIT"].replace("hereby granted", "hereby not granted"),
        "It is under the GNU General Public License, version 7.",
        "My driving license has a copyright warranty, and the table is reserved.",
        FULL_TEXTS["MIT"][:400],
        *EDGE_CASE_TEXTS,
    ]
    assert all(
        row["findings"] == row["licenses"] == [] for row in scan_texts(spark, texts)
    )


def test_reports_each_license_occurrence_once_in_long_text(spark):
    bundle = (
        FULL_TEXTS["MIT"] + FULL_TEXTS["BSD-3-Clause"] + "All rights reserved. "
    ) * 20
    (row,) = scan_texts(
        spark, [bundle + generate_prose(0, 200_000) + "\nLicensed under CC BY-NC 4.0."]
    )
    expected = ["MIT", "BSD-3-Clause", "LicenseRef-All-Rights-Reserved"] * 20 + [
        "CC-BY-NC-4.0"
    ]
    assert [finding["license"] for finding in row["findings"]] == expected
    assert row["licenses"] == sorted(set(expected))


def test_custom_templates_require_a_cue(spark):
    custom_templates = [
        LicenseTemplate("House", "Share this text with your neighbours only")
    ]
    (row,) = scan_texts(
        spark,
        [embed_in_prose(custom_templates[0].text)],
        templates=custom_templates,
        cues="neighbour",
    )
    assert row["licenses"] == ["House"]
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(make_documents(spark, []), custom_templates)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(doc_id, "Released under the MIT License.") for doc_id in (None, 1, 1)]
    actual = collect_sorted_rows(
        scan_licenses(table(spark, rows)), "doc_id", "licenses"
    )
    assert actual == [(None, ["MIT"]), (1, ["MIT"]), (1, ["MIT"])]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(*[st.lists(st.sampled_from("abc"), min_size=1, max_size=7)] * 2)
def test_alignment_matches_brute_force(template, words):
    match = align(template, words)
    windows = [
        words[start:end] for end in range(len(words) + 1) for start in range(end + 1)
    ]
    assert match.edits == min(edit_distance(template, window) for window in windows)
    assert match.edits == edit_distance(template, words[match.first : match.stop])
    assert sorted(template + match.added) == sorted(
        words[match.first : match.stop] + match.missing
    )
