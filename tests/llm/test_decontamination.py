"""Test spaced-seed overlap detection against a brute-force search of all alignments."""

import itertools
import random
import re

import pytest

from tankledger.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    table,
    add_conflicting_columns,
)


def benchmark(spark, rows):
    return add_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


def count_alignments(text: str | None, item: str | None) -> int:
    doc_words, item_words = (
        re.findall(r"\w+", (value or "").lower()) for value in (text, item)
    )
    count = 0
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + n < len(doc_words) and doc_words[shift + n] == word
            for n, word in enumerate(item_words)
        ]
        count += len(item_words) >= 8 and any(
            sum(matches[n : n + 13]) >= min(11, len(item_words))
            for n in range(len(matches))
        )
    return count


def test_tolerates_at_most_two_substitutions(spark):
    item = prose(1, 13).split()
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    rows = [
        (
            n,
            " ".join(
                "x" if pos in positions else word for pos, word in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    results = collect_by_doc_id(
        flag_contaminated(
            documents(spark, rows), benchmark(spark, [(1, " ".join(item))])
        )
    )
    assert [results[n].contaminated for n in range(len(substitutions))] == [
        len(positions) <= 2 for positions in substitutions
    ]


@pytest.mark.parametrize("joins", ["broadcast", "salted"], indirect=True)
def test_overlaps_match_brute_force(spark, joins):
    rng = random.Random(3)
    items = [(n, prose(n, 5 + n, vocabulary=6)) for n in range(20)] + [
        (None, prose(30, 15)),
        (40, None),
        (41, ""),
    ]
    rows = make_edge_case_rows()
    for n in range(120):
        passage = [
            word if rng.random() > 0.12 else "x"
            for word in rng.choice(items[:21])[1].split()
        ]
        rows.append(
            (
                n,
                f"{prose(100 + n, n % 7, 6)} {' '.join(passage[n % 3 :])} {prose(300 + n, n % 5, 6)}",
            )
        )
    result_df = flag_contaminated(
        documents(spark, rows), benchmark(spark, items + items[-6:])
    ).select("doc_id", "n_overlaps")
    expected = [
        (doc_id, sum(count_alignments(text, item) for _, item in items))
        for doc_id, text in rows
    ]
    assert (
        to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
        and 30 < sum(bool(count) for _, count in expected) < 100
    )


def find_overlapping_words(text: str, item: str) -> list[set[int]]:
    """Return the matching word positions in the text for each alignment that has an overlap."""
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    overlaps = []
    for shift in range(-len(item_words), len(doc_words)):
        matches = {
            n
            for n in range(len(doc_words))
            if 0 <= n - shift < len(item_words)
            and doc_words[n] == item_words[n - shift]
        }
        windows = [matches.intersection(range(start, start + 13)) for start in matches]
        overlaps.append(
            {
                n
                for window in windows
                if len(window) >= min(11, len(item_words))
                for n in window
            }
        )
    return list(filter(None, overlaps))


@pytest.mark.parametrize(
    "joins, crowd", [("broadcast", 0), ("salted", 2)], indirect=["joins"]
)
def test_merging_items_on_frequent_seeds_preserves_overlap_coverage(
    spark, joins, crowd
):
    rng = random.Random(5)
    instruction = prose(50, 9, 4)
    items = [
        (n or None, f"{prose(n, n % 4, 4)} {instruction} {prose(60 + n, n % 9, 4)}")
        for n in range(24)
    ]
    rows = []
    for n in range(90):
        passage = [
            word if rng.random() > 0.12 else "x"
            for word in rng.choice(items)[1].split()
        ]
        rows.append(
            (
                n,
                f"{prose(100 + n, n % 7, 4)} {' '.join(passage[n % 3 :])} {prose(300 + n, n % 5, 4)}",
            )
        )
    overlaps = benchmark_overlaps(
        documents(spark, rows * 2), benchmark(spark, items), OverlapRule(crowd=crowd)
    ).collect()
    assert 30 < len({row.document for row in overlaps}) < 80
    for doc_id, text in rows:
        expected = [
            (item_id, positions)
            for item_id, item in items
            for positions in find_overlapping_words(text, item)
        ]
        actual = [row for row in overlaps if row.document.doc_id == doc_id]
        assert {row[1:4] for row in actual} <= {
            (item_id, min(positions), max(positions)) for item_id, positions in expected
        }
        covered = {
            n for row in actual for n in range(row.first_word, row.last_word + 1)
        }
        assert all(positions <= covered for _, positions in expected) and all(
            row.places <= len(expected) for row in actual
        )


def test_items_with_shared_instruction_merge_into_one_overlap(spark):
    instruction = prose(1, 16)
    items = [
        (n, f"{instruction} item{n} {prose(1000 + n, 14, 10**9)}")
        for n in range(1, 301)
    ]
    instruction_rows = [
        (n, f"text{n} {instruction} {prose(2000 + n, 9, 10**9)}") for n in range(300)
    ]
    docs = documents(
        spark, [*instruction_rows, (300, items[199][1]), (301, prose(2, 40))]
    )
    items = benchmark(spark, items)
    assert benchmark_overlaps(docs, items).count() == len(instruction_rows) + 2
    result_df = flag_contaminated(docs, items).select(
        "doc_id", "n_overlaps", "item_id", "first_word", "overlap_words"
    )
    expected = [
        *((n, 300, 1, 1, 16) for n in range(300)),
        (300, 300, 200, 0, 31),
        (301, 0, None, None, 0),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_locates_passage_at_any_offset_ignoring_case_and_punctuation(spark):
    item = f"Élan {prose(1, 19)}"
    offsets = [0, 490, 500, 511, 512, 1020, 300_000]
    docs = documents(
        spark,
        [(n, f"{prose(2, n)} {item.upper().replace(' ', ' | ')}") for n in offsets],
    )
    result_df = flag_contaminated(
        docs, benchmark(spark, [(8, item), (7, item), (6, " ".join(item.split()[:14]))])
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (n, True, 3, 7, n, 20, 0, None) for n in offsets
    )


def test_preserves_clean_rows_and_avoids_python_udfs(spark, plans_run):
    docs = documents(
        spark, [*make_edge_case_rows(), (None, prose(1, 30)), (9100, prose(1, 30))]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, prose(1, 20))]))
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(docs.collect()[:-2])
    assert "Generate" in plans_run() and not re.search(
        "EvalPython|Pandas|InArrow|Cartesian|NestedLoop", plans_run()
    )


def test_matches_short_items_and_scripts_without_spaces(spark):
    short_item = "What is the capital of Burkina Faso?"
    cjk_item = "下列哪一项是世界上最长的河流？请选择。"
    items = benchmark(
        spark,
        [
            (1, short_item),
            (2, cjk_item),
            (3, "burkina faso"),
            *[(4, "Burkina Faso!")] * 2,
        ],
    )
    texts = [
        short_item.upper(),
        f"Quiz: {short_item}",
        cjk_item,
        f"题目{cjk_item.replace('长', '短')}",
        "What is the capital",
        "最长",
    ]
    docs = documents(spark, list(enumerate(texts)))
    result_df = flag_contaminated(docs, items).drop(
        "n_overlaps", "first_word", "overlap_words"
    )
    assert to_sorted_tuples(result_df.collect()) == [
        (0, True, None, 3, 1),
        (1, False, None, 3, 1),
        (2, True, 2, 0, None),
        (3, True, 2, 0, None),
        (4, False, None, 0, None),
        (5, False, None, 0, None),
    ]
    assert sorted(collect_by_doc_id(drop_contaminated(docs, items))) == [1, 4, 5]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=["111111"])


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())
