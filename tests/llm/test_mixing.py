"""Test that the sampling temperature meets its targets and the sampled documents match the source weights."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from tankledger.llm.mixing import choose_temperature, mix_sources
from tests.llm.corpora import documents, make_edge_case_rows, to_sorted_tuples, prose

SIZES = np.array([10.0, 100.0, 9000.0])
SOURCES = np.array([1.0, 3.0, 1.0])
ROWS = [
    (n, prose(n, 5 + n % 16), source)
    for n, source in enumerate(
        random.Random(0).choices(
            ["hot", "middle", "small", None], [70, 20, 4, 6], k=3000
        )
    )
]


def compute_sampling_weights(exponent: float, sizes: list[float]) -> list[float]:
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


@pytest.mark.parametrize("target", [0.5, 1.4, 2.3])
def test_exponent_achieves_target_entropy(target):
    weights = compute_sampling_weights(
        choose_temperature(SIZES, SOURCES, 100, target, math.inf).exponent,
        [10, 100, 100, 100, 9000],
    )
    assert -sum(weight * math.log2(weight) for weight in weights) == pytest.approx(
        target
    )


def test_clamps_unreachable_targets_and_enforces_max_epochs():
    assert [
        choose_temperature(SIZES, SOURCES, 100, target, 99).exponent
        for target in (0, 9)
    ] == [1, 0]
    capped_temperature = choose_temperature(SIZES, SOURCES, 9000, 9, max_epochs=3)
    assert 9000 * compute_sampling_weights(
        capped_temperature.exponent, [10, 100, 100, 100, 9000]
    )[0] == pytest.approx(3 * 10)
    with pytest.raises(ValueError):
        choose_temperature(SIZES, SOURCES, 30_000, None, max_epochs=3)


@pytest.mark.parametrize("joins", ["broadcast", "salted"], indirect=True)
def test_each_source_fills_its_quota_evenly(spark, joins):
    sampled_rows = mix_sources(
        documents(spark, ROWS), 30_000, target_entropy=1.8, block_tokens=300
    ).collect()
    weights = {row.source: row.source_weight for row in sampled_rows}
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.8)
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, weight in weights.items():
        source_rows, quota = sorted(
            (row for row in sampled_rows if row.source == source),
            key=lambda row: row.position,
        ), int(30_000 * weight)
        cumulative_tokens = np.cumsum([row.n_tokens for row in source_rows])
        assert quota - 20 < cumulative_tokens[-1] <= quota
        assert [
            row.position * quota + row.n_tokens / 2 for row in source_rows
        ] == pytest.approx(cumulative_tokens)
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in ROWS
                    if doc_source == source
                ]
            )
            == 1
        )
    epochs = [
        [
            row.doc_id
            for row in sorted(sampled_rows, key=lambda row: row.position)
            if (row.source, row.epoch) == ("small", n)
        ]
        for n in (0, 1)
    ]
    assert epochs[0] != epochs[1] and sorted(epochs[0]) == sorted(epochs[1])


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(docs, seed):
        return to_sorted_tuples(
            mix_sources(docs, 9000, block_tokens=300, seed=seed)
            .select("doc_id", "epoch", "position")
            .collect()
        )

    docs = documents(spark, ROWS)
    assert (
        collect_sample(docs.repartition(7), 1)
        == collect_sample(docs, 1)
        != collect_sample(docs, 2)
    )


def test_proportional_weights_sample_each_nonblank_row_once(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, prose(1, 300_000), None)]
    ).withColumn("a.`b", lit(1))
    mixed_df = mix_sources(docs, target_entropy=0).drop("n_tokens", "source_weight")
    assert {row.epoch for row in mixed_df.collect()} == {0}
    expected_df = docs.filter(r"text RLIKE '\\S'").drop("epoch", "position")
    assert to_sorted_tuples(
        mixed_df.drop("epoch", "position").collect()
    ) == to_sorted_tuples(expected_df.collect())


def test_heavily_duplicated_rows_are_preserved_and_interleaved(spark):
    docs = documents(
        spark, ROWS + [(None, prose(1, 9), "hot")] * 1500 + [(None, None, "hot")] * 400
    )
    docs = docs.withColumn("tags", create_map(lit("a"), lit(1)))
    sampled_rows = mix_sources(docs, target_entropy=0, block_tokens=300).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        [*range(len(ROWS)), *[None] * 1500]
    )
    hot_rows = sorted(
        (row for row in sampled_rows if row.source == "hot"),
        key=lambda row: row.position,
    )
    assert (
        max(
            len(list(run))
            for _, run in itertools.groupby(row.doc_id for row in hot_rows)
        )
        < 30
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_no_tokens(spark, rows):
    assert mix_sources(documents(spark, rows), budget=100).collect() == []


def test_logs_missed_entropy_target(caplog):
    assert choose_temperature(SIZES, SOURCES, 9000, 2.3, 2).entropy < 2.3
    assert "2.300 bits of entropy aimed for" in caplog.text


def test_sample_matches_sequential_scan_of_permuted_blocks(spark):
    docs = documents(spark, ROWS[:400])
    budget = 6000
    block_tokens = 300
    sizes = Counter()
    for _, text, source in ROWS[:400]:
        sizes[source] += len(text.split())
    doc_hashes = dict(docs.selectExpr("doc_id", "xxhash64(0, doc_id, text)").collect())
    blocks_df = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 9)) AS epoch")
    )
    blocks_df = blocks_df.selectExpr("*", "explode(sequence(0L, 20L)) AS block")
    block_hashes = {
        row[:3]: row[3]
        for row in blocks_df.selectExpr(
            "*", "xxhash64(0, source, epoch, block)"
        ).collect()
    }
    expected = []
    for source, size in sizes.items():
        ordered_rows = sorted(
            (
                epoch,
                block_hashes[
                    source, epoch, doc_hashes[n] % math.ceil(size / block_tokens)
                ],
                doc_hashes[n],
                n,
                len(text.split()),
            )
            for epoch in range(10)
            for n, text, doc_source in ROWS[:400]
            if doc_source == source
        )
        cumulative_tokens = itertools.accumulate(row[-1] for row in ordered_rows)
        expected += [
            (row[3], row[0])
            for row, tokens in zip(ordered_rows, cumulative_tokens)
            if tokens <= budget // len(sizes)
        ]
    mixed_df = mix_sources(
        docs, budget, target_entropy=9, max_epochs=10, block_tokens=block_tokens
    )
    assert to_sorted_tuples(
        mixed_df.select("doc_id", "epoch").collect()
    ) == to_sorted_tuples(expected)
