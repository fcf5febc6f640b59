"""Tests for chat formatting. All conversation turns are synthetic."""

import random

from hyetal.llm import chat
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    collect_records,
    table,
)

TURN_SCHEMA_PREFIX = "conv_id BIGINT, turn BIGINT, role STRING, "


def format_plain_turns(spark, rows: list[tuple], **options):
    turns = table(spark, rows, TURN_SCHEMA_PREFIX + "text STRING").withColumn(
        "parts", chat.text_parts("text")
    )
    return chat.format_conversations(turns, **options).withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "trained": chat.extract_trained_text("formatted", "loss_spans"),
        }
    )


def format_typed_turns(spark, rows: list[tuple]):
    return chat.format_conversations(
        table(spark, rows, f"{TURN_SCHEMA_PREFIX} parts ARRAY<{chat.PART_SCHEMA}>")
    )


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is 😀"},
        {"type": "image", "uri": "sky.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "drops.wav", "seconds": 2.01},
        {"type": "document", "uri": "log.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "text", "text": "Yes <"},
        {"text": "|image|>"},
        {"type": "image", "uri": "map.png", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "text", "text": "!"},
    ]
    (row,) = collect_records(
        format_typed_turns(
            spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
        )
    )
    text = row["formatted"]
    assert text == (
        "<|im_start|>user<|im_sep|>Is 😀<|image|><|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Yes <\\|image|><|image|>!<|im_end|>\n"
    )
    attachments = [(part["uri"], part["tokens"]) for part in row["attachments"]]
    assert attachments == [
        ("sky.png", 3),
        ("drops.wav", 51),
        ("log.pdf", 3072),
        ("map.png", 16384),
    ]
    assert all(
        text.startswith(f"<|{a['type']}|>", a["start"]) for a in row["attachments"]
    )
    assert row["attachment_tokens"] == 19510 and row["n_turns"] == 2
    assert [text[s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "Yes <\\",
        "|image|>",
        "!",
    ]


def test_handles_invalid_null_and_empty_parts(spark):
    invalid_parts = [
        {"type": "video", "uri": "storm.mp4"},
        {"type": "image", "width": -5, "height": -5},
        {"type": "image", "width": 5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "audio", "seconds": float("inf")},
    ]
    turns = [
        (1, 0, "user", invalid_parts),
        (2, 0, None, None),
        (3, 0, "", [None]),
        (4, 0, "", []),
    ]
    rows = collect_by_id(format_typed_turns(spark, turns), "conv_id")
    assert [part["tokens"] for part in rows[1]["attachments"]] == [None] * 5
    assert (
        rows[1]["attachment_tokens"] is None
        and "<|attachment|>" in rows[1]["formatted"]
    )
    for conv_id in (2, 3, 4):
        assert rows[conv_id]["formatted"] == "<|im_start|><|im_sep|><|im_end|>\n"
        assert rows[conv_id]["attachment_tokens"] == 0


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.SEPARATOR,
        chat.END,
        "<",
        "|",
        "\\",
        "<\\",
        "\n",
        "$1",
        "assistant",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    roles = rng.choices(
        ["user", "assistant", "x<", chat.SEPARATOR + "\n"], k=len(texts)
    )
    turns = [
        (n % 40, n, *turn) for n, turn in enumerate(zip(roles, texts, strict=True))
    ]
    rows = collect_by_id(format_plain_turns(spark, turns), "conv_id")
    for conv_id in range(40):
        expected_turns = [
            {"role": role, "text": text or ""}
            for _, _, role, text in turns[conv_id::40]
        ]
        assert rows[conv_id]["turns"] == expected_turns
        assert rows[conv_id]["formatted"].count("<|") == 3 * len(expected_turns)
        assistant_texts = [
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        ]
        assert rows[conv_id]["trained"] == "".join(assistant_texts)


def test_splits_sections_with_ties_duplicates_and_null_keys(spark):
    turns = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    turns += [(None, None, "user", "z"), (None, 0, "user", "c"), (None, 5, "user", "d")]
    rows = collect_by_id(format_plain_turns(spark, turns, section_turns=2), "section")
    texts = {
        section: [turn["text"] for turn in row["turns"]]
        for section, row in rows.items()
    }
    assert texts == {0: ["c", "a", "a", "b"], 2: ["d"], None: ["z"]}


def test_empty_input_returns_no_rows(spark):
    assert format_plain_turns(spark, []).collect() == []
