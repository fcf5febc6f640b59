"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

from hyetal.llm import secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
)
from tests.rows import collect_sorted_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET_KEY = "MadeUp/1" * 5
HEX_DIGITS = "0123456789abcdef"


def find_expected_strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Compute the expected strong findings using plain regular expressions."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    candidates = [
        (
            "assign",
            [m.span(2) for m in re.finditer(assignment_pattern, text, re.I | re.A)],
            12,
        ),
        ("access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 18),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text)], 16),
    ]
    findings = [
        (kind, start, end)
        for kind, spans, min_length in candidates
        for start, end in spans
        if end - start >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    rows = collect_by_id(secrets.scan(make_documents(spark, texts), **options))
    return [
        [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in rows[doc_id]["findings"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "x",
    ]
    fragments += [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:17],
        HEX_DIGITS,
        HEX_DIGITS[1:],
        "AKIA",
        "short",
        "token=",
        "user=me ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: ABCDEFGHIJKLMN",
        f"{generate_prose(0, 200_000)} {HEX_DIGITS}",
        HEX_DIGITS * 9999,
    ]
    texts.append(f"user=me token={HEX_DIGITS} {FAKE_ACCESS_KEY_ID}\n" * 3000)
    rows = collect_by_id(secrets.scan(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [(f["kind"], f["start"], f["end"]) for f in rows[doc_id]["findings"]]
        assert [
            s for s in spans if s[0] in ("assign", "access", "hex")
        ] == find_expected_strong_spans(text or "")


def test_weak_findings_require_complementary_finding_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user: ada and host=db.example.org": [],
        "password: hunter2": [],
        "user=ada password=${FROM_ENV}": [],
        f"see https://example.org/{HEX_DIGITS}": [("hex", HEX_DIGITS)],
        f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("bare_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}\n \n{FAKE_ACCESS_KEY_ID}": [("access", FAKE_ACCESS_KEY_ID)],
        "[one]\nuser=ada\n[two]\npwd=hunter2\n": [],
        "Server=db.example.org:1433;Uid=ada;Pwd=hun!er2;": [
            ("endpoint", "db.example.org:1433"),
            ("account", "ada"),
            ("password", "hun!er2"),
        ],
        "postgres://ada:hunter2@db.example.org/rain": [
            ("url_login", "ada:hunter2"),
            ("endpoint", "db.example.org"),
        ],
        "curl https://api.example.org -d password=MadeUpValue123": [
            ("endpoint", "api.example.org"),
            ("assign", "MadeUpValue123"),
        ],
    }
    assert dict(zip(cases, collect_findings(spark, list(cases)), strict=True)) == cases


def test_max_link_distance_is_exact_across_bin_boundaries(spark, as_if_large):
    layouts = [
        (offset, gap) for offset in range(0, 22, 3) for gap in (1, 9, 10, 11, 30)
    ]
    orderings = [
        (FAKE_ACCESS_KEY_ID, FAKE_SECRET_KEY),
        (FAKE_SECRET_KEY, FAKE_ACCESS_KEY_ID),
    ]
    texts = [
        " " * offset + (" " * gap).join(ordering)
        for offset, gap in layouts
        for ordering in orderings
    ]
    counts = [len(findings) for findings in collect_findings(spark, texts, reach=10)]
    assert counts == [2 if gap <= 10 else 1 for _, gap in layouts for _ in orderings]


def test_findings_include_linked_roles(spark):
    rows = collect_by_id(
        secrets.scan(
            make_documents(
                spark,
                [f"host=db.example.org {FAKE_ACCESS_KEY_ID} {HEX_DIGITS}", HEX_DIGITS],
            )
        )
    )
    assert [
        finding["linked"] for doc_id in (0, 1) for finding in rows[doc_id]["findings"]
    ] == [
        ["identifier", "secret"],
        ["endpoint", "secret"],
        ["endpoint", "identifier"],
        [],
    ]


def test_redaction_merges_overlaps_and_preserves_all_rows(spark):
    raw_text = f'😀 token="x{HEX_DIGITS}x" and {FAKE_ACCESS_KEY_ID}'
    redacted_text = '😀 token="[REDACTED]" and [REDACTED]'
    rows = [(1, raw_text, 0), (1, raw_text, 0), (None, HEX_DIGITS, None)]
    rows += [(2, None, None), (3, "", 0), (4, "a", 7)]
    docs_df = table(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    redacted_df = secrets.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (None, "[REDACTED]", 10),
        *[(1, redacted_text, len(redacted_text))] * 2,
        *rows[3:],
    ]
    assert collect_sorted_rows(redacted_df.select("spans", "letters").distinct()) == [
        ("spans", "letters")
    ]


def test_empty_input_returns_no_rows(spark):
    assert secrets.scan(make_documents(spark, [])).collect() == []
    assert secrets.redact(make_documents(spark, [])).collect() == []
