"""Test periodic run detection on adversarial texts against a brute-force scan of every period."""

import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tankledger.llm import periodic
from tankledger.llm.periodic import find_periodic_runs, summarise_runs
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)


def reference_runs(
    text: str | None, min_length: int = 12
) -> tuple[int, list[tuple], str]:
    words = [word.decode() for word in (text or "").encode().split()]
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        breaks = np.concatenate(
            [[-1], np.flatnonzero(ids[period:] != ids[:-period]), [len(words) - period]]
        )
        for gap in np.flatnonzero(
            np.diff(breaks) - 1 + period >= max(min_length, 2 * period)
        ):
            min_periods.setdefault(
                (int(breaks[gap]) + 1, int(breaks[gap + 1]) + period), period
            )
    runs = sorted((start, period, end) for (start, end), period in min_periods.items())
    dropped_positions = {
        pos for start, period, end in runs for pos in range(start + period, end)
    }
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        len(words),
        [(start, end - start, period) for start, period, end in runs],
        collapsed,
    )


def make_fibonacci_text(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


def nested(seed: int) -> str:
    """Generate text with nested repetitions and randomly inserted words."""
    rng, words = random.Random(seed), ["a"]
    while len(words) < 300:
        words = (words * rng.randint(2, 5))[rng.randrange(len(words)) :] + rng.choices(
            "abc", k=seed % 3
        )
        words.insert(rng.randrange(len(words)), rng.choice("abc"))
    return " ".join(words)


def test_runs_match_brute_force(spark):
    passages = [
        " ".join([prose(period, period)] * 2)
        for period in (5, 6, 15, 16, 17, 31, 32, 33, 63, 64, 65, 500)
    ]
    texts = [
        *passages,
        *[f"{prose(1, 40)} {passage} {passage[:-9]}" for passage in passages],
        *[passage.rsplit(maxsplit=1)[0] for passage in passages],
        *map(nested, range(40)),
        make_fibonacci_text(1500),
        "a b " * 90 + "a " + "a b " * 70,
        ("a " * 70 + "b ") * 5,
        "a " * 11,
        "a " * 12,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_periodic_runs(documents(spark, rows))
    assert "Exchange" not in get_executed_plan(result_df)
    results = [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(results) == to_sorted_tuples(
        (doc_id, *reference_runs(text)) for doc_id, text in rows
    )


blocks = st.tuples(st.text("ab", min_size=1, max_size=20), st.integers(1, 30)).map(
    lambda block: block[0] * block[1]
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.lists(blocks, max_size=3), st.integers(1, 3)), max_size=3),
    st.integers(1, 14),
)
def test_runs_do_not_cross_document_boundaries(text_specs, min_length):
    texts = [
        " ".join(("".join(parts) * repeats)[:700]) for parts, repeats in text_specs
    ] * 2
    batch_rows = periodic._detect_runs_batch(
        min_length, pa.array(texts, pa.string())
    ).to_pylist()
    results = [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in batch_rows
    ]
    assert results == [reference_runs(text, min_length) for text in texts]


def test_detects_runs_of_any_period_in_long_texts(spark):
    passage = " ".join(map(str, range(70_000)))
    texts = [
        "na " * 300_000,
        f"intro {passage} {passage} end",
        ("a " * 999 + "b ") * 200,
    ]
    results = collect_by_doc_id(
        find_periodic_runs(documents(spark, list(enumerate(texts))))
    )
    assert (results[0].runs, results[0].collapsed) == ([(0, 300_000, 1)], "na")
    assert (results[1].runs, results[1].collapsed) == (
        [(1, 140_000, 70_000)],
        f"intro {passage} end",
    )
    assert (len(results[2].runs), results[2].runs[1], results[2].collapsed) == (
        201,
        (0, 200_000, 1000),
        "a b",
    )


def test_summary_reports_first_longest_run(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, "x " * 12 + "a b c " * 4 + "a " + "y " * 13), (2, None)]
    assert to_sorted_tuples(
        summarise_runs(find_periodic_runs(documents(spark, rows))).collect()
    ) == [
        (
            1,
            3,
            12,
            13,
            3,
            4333,
            digest("0,12,1\n12,13,3\n25,13,1\n"),
            digest("x a b c y"),
        ),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]
    assert summarise_runs(find_periodic_runs(documents(spark, []))).collect() == []
