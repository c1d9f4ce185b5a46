"""Tests for secret scanning and masking. All passwords, keys and tokens are synthetic."""

import math
import random
import re
import string
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tankledger.llm import guesses
from tankledger.llm.credentials import common_words, mask_secrets, scan_secrets
from tankledger.llm.guesses import SEGMENT_PENALTY_BITS, EntropyEstimator, total_bits
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)

GUESSER = EntropyEstimator(["summer", "horse", "correct"])
CREDENTIAL_TEMPLATES = [
    "db_pwd = {}",
    "'passphrase' => '{}',",
    "postgres://app:{}@db.example/main",
    "run --password {} --verbose",
    "<Password>{}</Password>",
    "The password is {}.",
    "Das Kennwort lautet {}",
]


def find_fixed_format_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    formats = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in formats
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summer1987", ["word", "date"]),
        ("P@ssw0rd", ["word"]),
        ("correcthorse24.12.2019", ["word", "word", "date"]),
        ("xxxxxxxxxxxxxxxx", ["repeat"]),
        ("k9Tk9Tk9Tk9T", ["repeat"]),
        ("qwertyuiop", ["walk"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("horse#Zk7qM", ["word", "brute"]),
        ("", []),
    ],
)
def test_segmentation_uses_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.segment(value)] == patterns


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("pass Word h0rse 1999 0101 qwer aaa Z 7 # é".split()),
        max_size=6,
    )
)
def test_segmentation_minimizes_total_bits(parts):
    value = "".join(parts)
    patterns = GUESSER.patterns(value)

    @cache
    def min_bits(start):
        brute_force_costs = [
            (end, (end - start) * guesses._brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        pattern_costs = [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (
                bits + SEGMENT_PENALTY_BITS + min_bits(end)
                for end, bits in brute_force_costs + pattern_costs
            ),
            default=0,
        )

    segments = GUESSER.segment(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert math.isclose(total_bits(segments), min_bits(0))


def test_fixed_format_spans_match_regex_reference(spark):
    parts = [
        *"token API_KEY paſſword Secret' = abc AKIA é😀".split(),
        ": ",
        '"',
        "X7" * 4,
        "0f" * 6,
        " ",
        "\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + [
        "token: token: abcdefg"
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = scan_secrets(documents(spark, rows))
    assert "Exchange" not in get_executed_plan(result_df)
    certain_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(certain_spans) == to_sorted_tuples(
        (doc_id, find_fixed_format_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in certain_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_values_and_ignores_guessable_ones(spark):
    rng = random.Random(2)
    background = prose(2, 5000, 300)
    alphabet = string.ascii_letters + string.digits + "!#%&*"
    strong = ["".join(rng.choices(alphabet, k=rng.randint(10, 24))) for _ in range(140)]
    weak = [
        "changeme",
        "x" * 24,
        "********",
        "Password2024",
        "qwerty123456",
        "${DB_PASSWORD}",
        "your_password_here",
    ]
    weak += [
        "os.environ[name]",
        "YOUR-API-KEY",
        *[word for word in background.split()[:30] if word.isalpha()],
    ]
    values = [*strong, *[value for value in weak for _ in CREDENTIAL_TEMPLATES]]
    texts = [
        f"é {prose(n, 9, 300)} {CREDENTIAL_TEMPLATES[n % len(CREDENTIAL_TEMPLATES)].format(value)} on"
        for n, value in enumerate(values)
    ]
    docs = documents(spark, list(enumerate([*texts, background])))
    results = collect_by_doc_id(scan_secrets(docs, common_words(docs)))
    reported = [
        [text[span.start : span.end] for span in results[n].spans]
        for n, text in enumerate(texts)
    ]
    assert reported == [[value] for value in strong] + [[]] * (
        len(values) - len(strong)
    )


def test_common_corpus_words_suppress_false_positives(spark):
    docs = documents(
        spark,
        [
            (1, "Das Passwort ist unverschlüsselt."),
            (2, "b7b zoo Zoo unverschlüsselt " * 9),
        ],
    )
    assert (vocabulary := common_words(docs)) == ["zoo", "unverschlüsselt"]
    assert [
        len(collect_by_doc_id(scan_secrets(docs, words))[1].spans)
        for words in ([], vocabulary)
    ] == [1, 0]


def test_long_text_and_secret_are_not_truncated(spark):
    value = "".join(random.Random(3).choices(string.ascii_letters, k=100_000))
    text = f"{prose(3, 200_000)} Authorization: Bearer {value}"
    (span,) = collect_by_doc_id(scan_secrets(documents(spark, [(1, text)])))[1].spans
    assert span[:4] == (
        "header",
        len(text) - len(value),
        len(text),
        False,
    ) and span.bits > 5 * len(value)


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(
        spark,
        [(1, f"é token={'0f' * 12} and pwd: Zk7#qM2&vX9! end"), *make_edge_case_rows()],
    )
    expected = [(1, "é [SECRET] and pwd: [SECRET] end"), *make_edge_case_rows()]
    assert to_sorted_tuples(mask_secrets(docs).collect()) == to_sorted_tuples(
        documents(spark, expected).collect()
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        common_words(docs)
        == scan_secrets(docs).collect()
        == mask_secrets(docs).collect()
        == []
    )
