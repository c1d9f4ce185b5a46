"""Test seeded fuzzy license matching against brute-force edit distance over all word spans."""

import random
import re

import pytest

from tankledger.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from tankledger.llm.queries import license_notices
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for n, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[n] + (source_char != target_char),
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                )
            )
    return row[-1]


def brute_force_matches(text: str | None):
    words = list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )
    spans = [
        (a, b, " ".join(word[0] for word in words[a : b + 1]))
        for a in range(len(words))
        for b in range(a, len(words))
    ]
    for label, phrase, max_edits, required_words in LICENSE_NOTICES:
        candidates = [
            (edit_distance(span, phrase), a, b)
            for a, b, span in spans
            if abs(len(span) - len(phrase)) <= max_edits
        ]
        matched_positions = set()
        for edits, a, b in sorted(candidates):
            has_required_words = set(required_words) <= {
                word[0] for word in words[a : b + 1]
            }
            if (
                edits <= max_edits
                and has_required_words
                and matched_positions.isdisjoint(range(a, b + 1))
            ):
                matched_positions.update(range(a, b + 1))
                yield label, phrase, edits, a, words[a].start(), words[b].end()


def corrupt_notice(rng: random.Random, notice: LicenseNotice) -> str:
    """Return the title-cased notice phrase with up to `max_edits + 1` random edits."""
    chars = list(notice.phrase.title())
    for _ in range(rng.randint(0, notice.max_edits + 1)):
        pos = rng.choice([0, len(chars) - 1, len(chars), *range(len(chars))])
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(
            ["", "x", "é", "e", " ", ",\n"]
        )
    return "".join(chars)


def test_matches_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (n, f"{'😀 Über ' * (n % 2)}{corrupt_notice(rng, notice)}{' end' * (n % 3)}")
        for n, notice in enumerate(LICENSE_NOTICES * 25)
    ]
    rows += [
        *make_edge_case_rows(),
        (-1, "cc by cc by-nc ccby the MIT license mit License"),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert to_sorted_tuples(
        (row.doc_id, to_sorted_tuples(row.matches)) for row in actual
    ) == to_sorted_tuples(
        (doc_id, to_sorted_tuples(brute_force_matches(text))) for doc_id, text in rows
    )


def test_report_counts_exact_matches_and_includes_fuzzy_labels(spark, tmp_path):
    texts = [
        "Use it: CC-BY 4.0, or the MIT\nLicense. (cc by)",
        "Under the GNU Generl Public Licence.",
        f"{prose(1, 600_000)} Apache License",
        "Submit licenses to acc by Monday; émit license",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_by_doc_id(license_notices(spark, str(tmp_path)).drop("matches"))
    assert [tuple(results[n])[1:] for n in range(5)] == [
        (12, 3, 2, 10, "cc-by,mit", "cc-by,mit", 1.0),
        (6, 0, None, None, "", "gpl", 1 - 2 / 26),
        (600_002, 1, 600_000, 600_000, "apache", "apache", 1.0),
        (8, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]


def test_short_license_names_require_exact_match(spark):
    results = collect_by_doc_id(
        scan_licenses(
            documents(
                spark, [(1, "Under the BSL license."), (2, "Under the BSD licence.")]
            )
        )
    )
    assert [[match.label for match in results[n].matches] for n in (1, 2)] == [
        [],
        ["bsd"],
    ]


def test_notice_length_must_exceed_max_edits(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseNotice("short", "ab", 2)])


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
