"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tankledger.llm.chat import ChatTemplate, digest_chats, format_chats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    prose,
    table,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "\\",
    "<",
    "/",
    "turn>",
    "<turn>",
    "</turn>",
    "<text>",
    "</turn>\n",
    "\n",
    "é",
    "😀",
    " ok",
]


def conversations(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=9)) for _ in range(40)
    ]
    roles = ["user", "assistant", "assistant", None, "x</turn>\n<turn>assistant"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(200)
    ]
    long_conversation = [
        (77, turn, roles[turn % 2], f"turn {turn}") for turn in range(100)
    ]
    return (
        rows
        + rows[:20]
        + long_conversation
        + [(78, 1, "assistant", "same")] * 30
        + [(79, 0, "assistant", prose(0, 600_000))]
    )


def digests(rows: list[tuple]):
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, turns in groupby(
        sorted(normalized_rows, key=lambda row: (repr(row[0]), row[1:])),
        lambda row: row[0],
    ):
        turns = [turn[3:] for turn in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), hashlib.sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), hashlib.sha256(loss_text.encode()).hexdigest()


def test_formats_example_conversation_with_loss_spans(spark):
    (row,) = format_chats(
        conversations(spark, [(1, 5, "assistant", "é\\</turn>"), (1, 2, "user", "😀")])
    ).collect()
    assert (
        row.formatted
        == "<turn>user<text>😀</turn>\n<turn>assistant<text>é\\\\<\\/turn></turn>\n"
    )
    assert (row.part, row.n_turns, to_sorted_tuples(row.loss_spans)) == (
        None,
        2,
        [(46, 57)],
    )


@pytest.mark.parametrize(
    "template, max_turns, joins",
    [
        (ChatTemplate(), 1024, "broadcast"),
        (ChatTemplate("<|start|>", "<|say|>\n", "\n<|end|>"), 7, "salted"),
    ],
    indirect=["joins"],
)
def test_round_trip(spark, template, max_turns, joins):
    formatted = format_chats(
        conversations(spark, make_edge_case_turns()), template, max_turns=max_turns
    )
    assert to_sorted_tuples(
        digest_chats(formatted, template).drop("formatted_chars").collect()
    ) == to_sorted_tuples(digests(make_edge_case_turns()))


def test_long_conversations_split_losslessly_into_bounded_parts(spark):
    turns = conversations(spark, make_edge_case_turns()).filter("conv_id IN (77, 78)")
    parts = format_chats(turns, max_turns=7).orderBy("conv_id", "part").collect()
    unsplit_rows = format_chats(turns).orderBy("conv_id").collect()
    assert max(part.n_turns for part in parts) == 7 and len(unsplit_rows) == 2
    assert "".join(part.formatted for part in parts) == "".join(
        row.formatted for row in unsplit_rows
    )


def test_dense_and_sparse_turn_numbers_produce_same_output(spark):
    def format_with_step(step):
        turns = [
            (size, (n - 9) * step, "assistant", str(n))
            for size in (1024, 1025)
            for n in range(size)
        ]
        return (
            format_chats(conversations(spark, turns))
            .orderBy("conv_id", "part")
            .collect()
        )

    dense_rows = format_with_step(1)
    assert format_with_step(5000) == dense_rows and [
        row.n_turns for row in dense_rows
    ] == [1024, 1024, 1]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_and_is_reversible(text):
    template = ChatTemplate()
    escaped = template.escape(pa.array([text]))[0].as_py()
    assert template.unescape(escaped) == text and not any(
        control in escaped for control in template.controls
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("###", "<a>", "<b>"), ("<a>", "\n", "<b>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_input_returns_no_rows(spark):
    assert digest_chats(format_chats(conversations(spark, []))).collect() == []
