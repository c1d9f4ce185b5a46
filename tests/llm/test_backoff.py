"""Test Spark stupid-backoff scores against an in-memory reference model."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from tankledger.llm.backoff import (
    _build_cells,
    _decode_counts,
    _assign_blocks,
    _decode_keys,
    _route_to_shards,
    score_backoff,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows

ROWS = (
    [(n, prose(n, 5 * n, vocabulary=3 + n % 40)) for n in range(90)]
    + make_edge_case_rows()
    + [(100, prose(7, 60_000, 12))]
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def grams(words: tuple, order: int) -> Counter:
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_scores(rows: list[tuple], corpus: list[tuple] | None, order: int):
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(grams(tokenize_words(text), order))
    for doc_id, text in rows:
        words = tokenize_words(text)
        log_score = 0.0
        matches_by_order = [0] * (order + 1)
        held_out_counts = grams(words, order) if corpus is None else Counter()
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while len(ngram) > 1 and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram = ngram[1:]
                log_score = log_score + math.log(0.4)
            count = corpus_counts[ngram] - held_out_counts[ngram]
            log_score += math.log(
                max(count, 0.5)
                / max(corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
            matches_by_order[len(ngram) if count else 0] += 1
        yield doc_id, len(words), log_score, (
            math.exp(-log_score / len(words)) if words else None
        ), matches_by_order


@pytest.mark.parametrize(
    "order, sizes", [(3, {}), (1, {}), (5, dict(block_bytes=9000, shard_bytes=7000))]
)
def test_leave_one_out_scores_match_reference(spark, order, sizes):
    scores = score_backoff(documents(spark, ROWS), order=order, **sizes)
    assert_same_rows(
        map(tuple, scores.collect()), brute_force_scores(ROWS, None, order)
    )


@pytest.mark.parametrize("corpus", [ROWS[40:70], []])
def test_scores_against_separate_corpus(spark, corpus):
    scores = score_backoff(documents(spark, ROWS), documents(spark, corpus))
    assert_same_rows(map(tuple, scores.collect()), brute_force_scores(ROWS, corpus, 3))


@pytest.mark.parametrize("max_fan_out, corpus", [(4, None), (8, ROWS[40:70])])
def test_multi_hop_routing_preserves_scores(spark, max_fan_out, corpus):
    sizes = dict(block_bytes=9000, shard_bytes=7000, max_fan_out=max_fan_out)
    scores = score_backoff(
        documents(spark, ROWS), corpus and documents(spark, corpus), **sizes
    )
    assert get_executed_plan(scores).count("FlatMapCoGroupsInArrow") == (
        3 if corpus else 4
    )
    assert_same_rows(map(tuple, scores.collect()), brute_force_scores(ROWS, corpus, 3))


def test_cells_per_block_are_bounded_at_each_hop_regardless_of_shard_count(spark):
    docs = documents(spark, [(n, prose(n, 100).ljust(992)) for n in range(320)])
    blocks, _ = _assign_blocks(docs, block_bytes=20_000)
    cells_by_hop = [
        cells.select("shard").collect()
        for cells in _route_to_shards(blocks, 3, fan_out=4, hops=3)
    ]
    assert [(len(cells), len(set(cells))) for cells in cells_by_hop] == [
        (16 * 4, 4),
        (16 * 4, 16),
        (16 * 4, 64),
    ]


def test_heavily_duplicated_rows_are_spread_across_blocks_and_scored_correctly(spark):
    rows = ROWS[:40] + [(None, prose(1, 30, vocabulary=9))] * 2500 + [(7, None)] * 2500
    docs = documents(spark, rows)
    blocks, _ = _assign_blocks(docs, block_bytes=16_000)
    assert max(Counter(row.block for row in blocks.collect()).values()) < len(rows) / 10
    assert_same_rows(
        map(tuple, score_backoff(docs, block_bytes=16_000).collect()),
        brute_force_scores(rows, None, 3),
    )


def test_cell_encoding_round_trips_keys_and_counts():
    keys = np.array([0, 1, 1 << 40, (1 << 63) + 1, (1 << 64) - 1], np.uint64)
    counts = np.array([1, 255, 256, 1 << 40, 7])
    cells = _build_cells(0, np.array([0, 1]), keys, counts, np.array([0, 3, 5]))
    assert (_decode_keys(cells).tolist(), _decode_counts(cells).tolist()) == (
        keys.tolist(),
        counts.tolist(),
    )


def test_score_matches_hand_computed_example(spark):
    scores = score_backoff(
        documents(spark, [(1, "A b c, a z")]),
        documents(spark, [(1, "a b c"), (2, "a b a")]),
    )
    assert collect_by_doc_id(scores)[1].log_score == pytest.approx(
        math.log(3 / 6 * 2 / 3 * 1 / 2 * 0.16 * 3 / 6 * 0.16 * 0.5 / 6)
    )


def test_texts_and_exploded_ngrams_are_shuffled_once(spark, samples):
    plan = get_executed_plan(
        score_backoff(
            spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
        )
    )
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, 4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_handles_input_without_words(spark, rows):
    assert_same_rows(
        map(tuple, score_backoff(documents(spark, rows)).collect()),
        brute_force_scores(rows, None, 3),
    )
