"""Test per-host boilerplate removal and text quality metrics against pure-Python reference implementations."""

import random
import re
from collections import Counter

import pytest

from tankledger.llm.quality import apply_quality_rules
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)


def reference_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rows = [
        (n, prose(n, 30 + 7 * n, vocabulary=2 + n)) for n in range(30)
    ] + make_edge_case_rows()
    rows += [
        (50, prose(0, 700_000)),
        (51, "<a> #1 | $%&*\n \n \nx\nx \nx"),
        (52, "a b"),
        (53, "c a b c"),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = (
        apply_quality_rules(documents(spark, rows)).select("doc_id", *columns).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("joins", ["broadcast", "salted"], indirect=True)
def test_removes_lines_above_host_frequency_threshold(spark, joins):
    def make_body(seed):
        return prose(seed, 60).replace("\n", " ")

    menu = make_body(999)
    duplicate_row = (300, f"{make_body(300)}\nMy motto", "small")
    rows = [
        (
            n,
            f"Page {n % 10} OF 9!\n{make_body(n)}\n\npage 1, of 2" + "\nRare" * (n < 5),
            "large",
        )
        for n in range(100)
    ]
    rows += [
        (200 + n, f"{menu}\n{make_body(200 + n) if n else 'Hello there'}", None)
        for n in range(4)
    ]
    rows += [duplicate_row] * 5 + [
        (301 + n, f"{make_body(301 + n)}\nPage 1 of 9", "small") for n in range(3)
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    results = collect_by_doc_id(result_df)
    assert result_df.count() == len(rows)
    assert (results[7].text, results[7].lines_removed, results[7].words_removed) == (
        f"{make_body(7)}\n",
        2,
        8,
    )
    assert results[4].text.endswith("\nRare") and results[201].text == make_body(201)
    assert results[300].lines_removed == results[301].lines_removed == 0
    assert [
        (row.doc_id, row.depleted, row.base_failed)
        for row in results.values()
        if not row.kept
    ] == [(200, True, False)]


def test_line_removal_and_verdicts_match_reference(spark):
    def normalize_line(line):
        return re.sub("[^a-z0]", "", re.sub("[0-9]", "0", line.lower()))

    rng = random.Random(4)
    lines = [prose(n, 5 + n % 30).replace("\n", " ") for n in range(150)] + [
        "",
        "--",
        "Page 1",
        "PAGE 2!",
    ]
    weights = [1 / (1 + n % 50) for n in range(len(lines))]
    texts = [rng.choices(lines, weights, k=rng.randint(1, 9)) for _ in range(300)]
    hosts = rng.choices(["large", "small", None], [20, 3, 2], k=len(texts))
    doc_frequencies = Counter(
        (host, line)
        for host, text in zip(hosts, texts)
        for line in set(map(normalize_line, text))
        if line
    )
    expected = []
    for n, (host, text) in enumerate(zip(hosts, texts)):
        threshold = min(max(hosts.count(host) * 0.05, 3), 20)
        cleaned_text = "\n".join(
            line
            for line in text
            if doc_frequencies[host, normalize_line(line)] <= threshold
        )
        n_words, *_, failed = reference_metrics("\n".join(text))
        expected.append(
            (n, cleaned_text, not failed and len(cleaned_text.split()) >= 0.3 * n_words)
        )
    result_df = apply_quality_rules(
        documents(spark, list(zip(range(300), map("\n".join, texts), hosts)))
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "kept").collect()
    ) == to_sorted_tuples(expected)
    assert 30 < sum(passed for *_, passed in expected) < 270


def test_frequency_threshold_is_capped_for_large_hosts(spark):
    docs = documents(
        spark,
        [
            (n, prose(n, 9).replace("\n", " ") + "\nFooter" * (n < 6))
            for n in range(200)
        ],
    )
    assert (
        apply_quality_rules(docs, most_limit=5).filter("lines_removed > 0").count() == 6
    )


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
