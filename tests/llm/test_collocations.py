"""Test phrase counts and ranks against a brute-force Python reference implementation."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tankledger.llm import collocations
from tankledger.llm.collocations import (
    frequent_phrases,
    pack_counts_by_shard,
    rank_collocations,
    sum_tallies,
)
from tankledger.llm.double_array import ROOT, DoubleArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    table,
    add_conflicting_columns,
)

COUNTS_SCHEMA = "lang string, phrase string, f bigint"


def corpus(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, "lang string, text string")
    ).selectExpr("*", "1 f", "2 phrase", "3 tag")


def reference_counts(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for length in range(1, 5):
                counts.update(
                    (lang, " ".join(words[n : n + length]))
                    for n in range(len(words) - length + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_ranks(counts, top_k):
    def find_min_dice_split(lang, phrase):
        words = phrase.split(" ")
        splits = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        return min(
            (
                (2_000_000 * counts[lang, phrase] // sum(split), *split)
                for split in splits
            ),
            key=lambda split: split[0],
        )

    for lang in {lang for lang, _ in counts}:
        phrase_counts = {
            phrase: count
            for (language, phrase), count in counts.items()
            if language == lang and " " in phrase
        }
        scored = [
            (*find_min_dice_split(lang, phrase), freq, phrase)
            for phrase, freq in phrase_counts.items()
            if all(
                100 * other_freq < 80 * freq
                for other, other_freq in phrase_counts.items()
                if f" {phrase} " in f" {other} " != f" {phrase} "
            )
        ]
        scored.sort(key=lambda row: (-row[0], -row[3], row[4].encode()))
        for rank, (score, left_freq, right_freq, freq, phrase) in enumerate(
            scored[:top_k], 1
        ):
            yield lang, rank, phrase, freq, left_freq, right_freq, counts[
                lang, ""
            ], score


def make_mixed_rows():
    rng = random.Random(1)
    fragments = [
        "The ",
        "the\t",
        "of ",
        "É ",
        "é ",
        "😀 ",
        "ﬁ ",
        "new york city ",
        "a a ",
        "x\x00 ",
        ". ",
        ",",
        "\r",
    ]
    rows = [
        (
            rng.choice(["en", "de", "", "und", None]),
            "".join(rng.choices(fragments, k=50)),
        )
        for _ in range(150)
    ]
    return [*rows, rows[0], *[("the", text) for text in EDGE_CASE_TEXTS]]


@pytest.mark.parametrize(
    ("joins", "layout"),
    [("broadcast", {}), ("salted", dict(trie_phrases=150, max_tries=2))],
    indirect=["joins"],
    ids=["one trie", "two tries and a shuffle"],
)
def test_counts_and_ranks_match_reference(spark, joins, layout):
    expected = reference_counts(make_mixed_rows(), 5)
    counts = frequent_phrases(corpus(spark, make_mixed_rows()), min_count=5, **layout)
    assert to_sorted_tuples(counts.collect()) == to_sorted_tuples(
        (*key, count) for key, count in expected.items()
    )
    assert to_sorted_tuples(
        rank_collocations(counts, 40).collect()
    ) == to_sorted_tuples(reference_ranks(expected, 40))


def test_checksum_collisions_and_saturated_bitmap_do_not_affect_counts(
    spark, monkeypatch
):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    monkeypatch.setattr(collocations, "_MOST_BITS", 64)
    rows = [
        ("en", "a plumless. a buckeroo. " * 3 + "b plumless. buckeroo. " * 5),
        ("en", "go on " * 150_000),
    ]
    counts = frequent_phrases(corpus(spark, rows), min_count=5)
    assert to_sorted_tuples(counts.collect()) == to_sorted_tuples(
        (*key, count) for key, count in reference_counts(rows, 5).items()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    int64_max = 2**63 - 1
    counts = {
        ("en", ""): int64_max,
        ("en", "a"): int64_max,
        ("en", "b"): int64_max - 1,
        ("en", "a b"): int64_max - 1,
    }
    counts |= {("en", "b b"): int64_max // 2, ("en", "a b b"): int64_max // 2}
    ranked = rank_collocations(
        table(spark, [(*key, count) for key, count in counts.items()], COUNTS_SCHEMA)
    )
    assert (
        to_sorted_tuples(ranked.collect())
        == to_sorted_tuples(reference_ranks(counts, 9))
        != []
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        rank_collocations(frequent_phrases(corpus(spark, rows), max_words=2)).collect()
        == []
    )


paths = st.lists(st.integers(0, 40).map(str), min_size=1, max_size=4).map(tuple)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(paths, unique=True, max_size=80), st.lists(paths, max_size=20))
def test_double_array_trie_accepts_exactly_the_inserted_sequences(
    sequences, probe_sequences
):
    trie = DoubleArray.of(pa.array(sequences, pa.list_(pa.string())))
    for words in [*sequences, *probe_sequences]:
        states = np.array([ROOT])
        for word_id in trie.spell(pa.array(words)):
            states = trie.advance(states, np.array([word_id]))[1]
        accepted = [
            sequence_id for sequence_id in trie.accepts[states] if sequence_id >= 0
        ]
        assert accepted == ([sequences.index(words)] if words in sequences else [])


@pytest.mark.parametrize("most_held", [1, 1000])
def test_shard_exceeding_buffer_limit_preserves_counts(most_held):
    rng = np.random.default_rng(0)
    expected = Counter()
    actual = Counter()
    all_keys = rng.integers(-(2**63), 2**63, 300)
    partial_counts = [
        (rng.permutation(all_keys)[:size], rng.integers(1, 9, size))
        for size in (200, 0, 200, 200)
    ]
    for keys, counts in partial_counts:
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    packed = pa.concat_tables(
        pack_counts_by_shard(*partial) for partial in partial_counts
    ).sort_by("shard")
    for batch in sum_tallies(10, packed.to_batches(max_chunksize=7), most_held):
        actual.update(dict(zip(*batch.to_pydict().values())))
    frequent = {key: count for key, count in expected.items() if count >= 10}
    assert frequent.items() <= actual.items() <= expected.items() and (
        actual == frequent
    ) == (most_held > 1)
