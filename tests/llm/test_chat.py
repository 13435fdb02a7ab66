"""Tests for chat normalisation, formatting and auditing. All conversations are synthetic."""

import json
import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import VERY_LONG_TEXT, add_conflicting_columns
from tests.support.compare import collect_by_key, get_physical_plan
from trainfeed.llm.chat import ChatTemplate, audit_conversations, format_conversations
from trainfeed.llm.chat_layouts import Layout, TurnSpec, normalise_turns, detect_layouts
from trainfeed.runtime import create_local_dataframe

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
CONTENT_PARTS = [{"type": "text", "text": "a"}, {"type": "image"}, {"text": "b"}]
SHAREGPT_MESSAGES = [
    {"from": "human", "value": "Hi"},
    {"from": "gpt", "value": "Hello"},
]
LAYOUT_CASES = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    ({"meta": {"prompt": 1}, "messages": MESSAGES * 2}, "messages", EXPECTED_TURNS * 2),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "messages",
        [("user", "a\n\nb")],
    ),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    (
        {"conversations": SHAREGPT_MESSAGES, "system": "Help"},
        "speakers",
        [("system", "Help"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"output": 4, "input": "b", "instruction": "a"},
        "instruction",
        [("user", "a\n\nb"), ("assistant", "4")],
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "system": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    ({"question": "Hi", "answer": "Hello"}, "question_answer", EXPECTED_TURNS),
    (
        {"role": "tool", "text": '[1, {"a": "\x00🙂"}]'},
        "turn",
        [("tool", '[1, {"a": "\x00🙂"}]')],
    ),
    ({"prompt": "no answer"}, None, None),
    ([1, 2], None, None),
]


def create_records_df(spark, records):
    return create_local_dataframe(
        spark, records, "conv_id long, position long, record string"
    )


def create_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [json.dumps(record) for record, _, _ in LAYOUT_CASES] + [
        "{broken",
        "",
        None,
    ]
    records_df = add_conflicting_columns(
        create_records_df(spark, [(i, 0, text) for i, text in enumerate(texts)])
    )
    detected_df = detect_layouts(records_df)
    assert not re.search("Python|Arrow", get_physical_plan(detected_df))
    actual = sorted(detected_df.collect())
    expected = [case[1:] for case in LAYOUT_CASES] + [(None, None)] * 3
    assert [(row.layout, row.turns) for row in actual] == expected
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert actual[1].paths[:3] == ["messages", "messages[].content", "messages[].role"]
    assert "meta.prompt" in actual[1].paths


def test_supports_custom_layout_and_preserves_turn_order(spark):
    turn_specs = [TurnSpec(["in.text"], "user"), TurnSpec(["out"], "assistant")]
    make_record = '{{"in": {{"text": "{}"}}, "out": "{}"}}'.format
    rows = [
        (1, None, make_record("e", "f")),
        (1, 7, make_record("c", "d")),
        (1, 2, make_record("a", "b")),
    ]
    layouts = [Layout("nested", ["in.text", "out"], turn_specs)]
    turns_df = normalise_turns(
        create_records_df(spark, [*rows, (1, 3, "{}")]), layouts
    ).orderBy("turn")
    assert [row.text for row in turns_df.collect()] == list("abcdef")


def test_renders_and_masks_small_conversation_with_one_shuffle(spark):
    rows = [(1, 1, "assistant", "🙂</s>"), (1, 0, "user", "Hi")]
    formatted_df = format_conversations(create_turns_df(spark, rows))
    single_segment_plan, multi_segment_plan = get_physical_plan(
        audit_conversations(formatted_df)
    ).split("\n   +- ")
    assert (
        single_segment_plan.count("Exchange hashpartitioning") == 1
        and "LocalTableScan <empty>" in multi_segment_plan
    )
    (actual,) = formatted_df.collect()
    assert actual.text == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>🙂<␛/s><|im_end|>"
    )
    assert [actual.text[start:][:length] for start, length in actual.loss_spans] == [
        "🙂<␛/s>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "(:)", "</t>", escape="\\")]
)
def test_adversarial_and_edge_case_turns_round_trip_across_segments(spark, template):
    special_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    rng = Random(0)
    fragments = [
        *special_tokens,
        template.escape,
        "<",
        "<|im_",
        "end|>",
        "\n",
        "$1",
        "é🙂",
    ]

    def generate_content():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 5])

    rows = [
        (
            rng.choice([None, 1, 1, 2]),
            rng.choice([None, *range(30)]),
            role,
            generate_content(),
        )
        for _ in range(40)
        for role in ("user", "assistant", generate_content())
    ]
    rows += [
        *rows[:5],
        (3, 0, "assistant", VERY_LONG_TEXT),
        (4, 0, "user", "no answer"),
    ]
    turns_df = add_conflicting_columns(create_turns_df(spark, rows))
    formatted_df = format_conversations(turns_df, template, turns_per_segment=7)
    for row in formatted_df.select(
        "text", F.size(template.parse(F.col("text"))).alias("n")
    ).collect():
        assert [row.text.count(token) for token in special_tokens] == [row.n] * 3 + [
            0
        ] * len(template.reserved)
        assert row.n <= 7

    audits = collect_by_key(audit_conversations(formatted_df, template), "conv_id")
    assert audits.keys() == {None, 1, 2, 3, 4}
    for conv_id, audit in audits.items():
        turns = sorted(
            (i is None, i or 0, r or "", t or "") for c, i, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(part.encode()).hexdigest() for part in (transcript, loss_text)
        ]
        assert list(audit.values())[1:5] == [
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        ]


def test_audits_long_conversations_without_collect_list(spark):
    texts = [f"é🙂 {i} " * 1000 for i in range(60)]
    rows = [
        (conv_id, i, "assistant", text)
        for conv_id in (None, 1)
        for i, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), turns_per_segment=2
    )
    audit_df = audit_conversations(formatted_df.repartition(3).localCheckpoint())
    assert "collect_list" not in get_physical_plan(audit_df)
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    loss_text = "".join(texts)
    digests = [sha256(part.encode()).hexdigest() for part in (transcript, loss_text)]
    expected = (60, digests[0], len(loss_text), digests[1], len(transcript) + 30 * 60)
    assert {row[0]: row[1:] for row in audit_df.collect()} == {
        None: expected,
        1: expected,
    }


def test_empty_input_returns_no_rows_and_ambiguous_template_raises(spark):
    assert (
        format_conversations(normalise_turns(create_records_df(spark, []))).count() == 0
    )
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="###")


@pytest.mark.parametrize(
    ("max_row_bytes", "streams"), [(1 << 20, False), (1_000, True)]
)
def test_audit_uses_python_udf_only_above_max_row_bytes(spark, max_row_bytes, streams):
    texts_by_id = {
        conv_id: [f"é🙂 {i} " * n for i in range(25)]
        for conv_id, n in ((None, 50), (1, 1))
    }
    rows = [
        (conv_id, i, "assistant", text)
        for conv_id in texts_by_id
        for i, text in enumerate(texts_by_id[conv_id])
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), turns_per_segment=2
    )
    audit_df = audit_conversations(
        formatted_df.repartition(3), max_row_bytes=max_row_bytes
    )
    assert bool(re.search("Python|Arrow", get_physical_plan(audit_df))) == streams
    expected = {}
    for conv_id, texts in texts_by_id.items():
        transcript, loss_text = "".join(
            f"assistant\n{text}\n" for text in texts
        ), "".join(texts)
        digests = [
            sha256(part.encode()).hexdigest() for part in (transcript, loss_text)
        ]
        expected[conv_id] = [
            conv_id,
            25,
            digests[0],
            len(loss_text),
            digests[1],
            len(transcript) + 30 * 25,
        ]
    assert {
        conv_id: list(row.values())
        for conv_id, row in collect_by_key(audit_df, "conv_id").items()
    } == expected
