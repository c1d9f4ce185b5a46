"""Test the SimHash trie join against a brute-force comparison of all fingerprint pairs."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tankledger.llm import trie
from tankledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    table,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(keys, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in itertools.combinations(sorted(set(keys)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_components(keys, pairs) -> dict[int, frozenset]:
    components = {key: frozenset([key]) for key in keys}
    for a, b in pairs:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def generate_clustered_keys(count: int) -> list[int]:
    """Generate clustered, chained and isolated keys with Hamming distances on both sides of the threshold."""
    rng, keys = random.Random(count), [0, 2**64 - 1]
    while len(keys) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 3, 4, 5, 30]))
        )
        keys.append(rng.choice(keys) ^ flip_mask)
    return sorted(set(keys))


def corpus() -> list[tuple]:
    rng, texts = random.Random(0), []
    for seed in range(12):
        words = prose(seed, 400).split()
        for _ in range(1 + 3 * seed):
            words[rng.randrange(400)] = "other"
            texts.append(" ".join(words))
    texts += [texts[3].upper(), prose(50, 30_000), prose(50, 30_001)] + [
        prose(51, 20)
    ] * 120
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, texts[5]), (0, texts[0])]


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_pair_within_distance_once(budget, monkeypatch):
    monkeypatch.setattr(trie, "FRONTIER_PAIRS", 50)
    keys = np.array(generate_clustered_keys(900), np.uint64)
    pairs = trie.find_hamming_pairs(
        keys, trie.build_tries(keys, np.array([0, 400, 401, len(keys)])), budget
    )
    actual = sorted(
        tuple(sorted(pair))
        for a, b in pairs
        for pair in zip(keys[a].tolist(), keys[b].tolist())
    )
    assert actual == sorted(
        find_pairs_within_distance(keys[:400].tolist(), budget)
        | find_pairs_within_distance(keys[401:].tolist(), budget)
    )


@pytest.mark.parametrize("max_distance, task_keys", [(3, 200_000), (3, 60), (1, 20)])
def test_trie_partitioning_preserves_connected_components(
    spark, max_distance, task_keys
):
    keys = generate_clustered_keys(700)
    fingerprints_df = table(
        spark, [(key - 2**64 * (key >> 63),) for key in keys], "fingerprint bigint"
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in link_fingerprints(
            fingerprints_df, max_distance, task_keys
        ).collect()
    ]
    assert reference_components(keys, edges) == reference_components(
        keys, find_pairs_within_distance(keys, max_distance)
    )


@pytest.mark.parametrize("joins", ["broadcast", "salted"], indirect=True)
def test_groups_match_brute_force(spark, joins):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in corpus()]
    groups = reference_components(
        [key for _, key in rows],
        find_pairs_within_distance([key for _, key in rows], 3),
    )
    members = {
        key: [doc_id for doc_id, doc_key in rows if doc_key in group]
        for key, group in groups.items()
    }
    expected = [
        (doc_id, key, min(set(members[key]) - {None}, default=None), len(members[key]))
        for doc_id, key in rows
    ]
    actual = near_duplicate_groups(documents(spark, corpus())).collect()
    assert max(map(len, groups.values())) > 5
    assert to_sorted_tuples(
        (doc_id, key % 2**64, *rest) for doc_id, key, *rest in actual
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    docs = documents(
        spark,
        [
            (3, a),
            (2, a),
            (2, a),
            (None, a),
            (None, b),
            (None, b),
            (3, c),
            (4, d),
            (6, ""),
            (5, None),
        ],
    )
    expected_df = documents(spark, [(2, a), (None, b), (3, c), (4, d), (5, None)])
    assert to_sorted_tuples(drop_near_duplicates(docs).collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
