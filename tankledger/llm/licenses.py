"""Detect and locate short license notices in text, including misspelled or corrupted ones.

A notice that allows `k` edits is split into `k + 1` seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds the seeds of all notices in one pass, so fuzzy matching runs only on the few candidate spans.
"""

import itertools
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tankledger.llm import arrays
from tankledger.llm.frames import batch_udf, sanitize_text


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match.

    A single edit can turn one short license name into another, so the `intact` words must match exactly.
    """

    label: str
    phrase: str
    max_edits: int
    intact: tuple[str, ...] = ()


# Names and boilerplate of common licenses. Each edit limit is below the distance to any other license's phrase.
LICENSE_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("apache", "apache software license", 2),
    LicenseNotice("mit", "mit license", 0),
    LicenseNotice("mit", "mit licence", 0),
    LicenseNotice("mit", "the mit license", 1, ("mit",)),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "the bsd license", 1, ("bsd",)),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "licensed under cc by", 1, ("cc", "by")),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("unlicense", "free and unencumbered software", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCH_FIELDS = dict(
    label=pa.string(),
    phrase=pa.string(),
    edits=pa.int32(),
    word=pa.int64(),
    start=pa.int64(),
    end=pa.int64(),
)
_SCAN_SCHEMA = (
    "n_words bigint, matches array<struct<label: string, phrase: string, edits: int, word: bigint, start: bigint,"
    " end: bigint>>"
)


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and join the words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _indices_near(offsets: list[int], target: int, tolerance: int) -> range:
    return range(
        bisect_left(offsets, target - tolerance),
        bisect_right(offsets, target + tolerance),
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        notices = [
            notice._replace(phrase=_normalize_text(notice.phrase)) for notice in notices
        ]
        if not notices or any(
            notice.max_edits >= len(notice.phrase) for notice in notices
        ):
            raise ValueError(
                "There must be a notice, and each needs more characters than it allows edits."
            )
        self.patterns = {}
        self.seeds = ahocorasick.Automaton()
        for notice in notices:
            edit_limits = range(notice.max_edits + 1)
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={n}}}")
                for n in edit_limits
            ]
            seed_bounds = [
                len(notice.phrase) * i // len(edit_limits)
                for i in range(len(edit_limits) + 1)
            ]
            for start, end in itertools.pairwise(seed_bounds):
                seed = notice.phrase[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice, end - 1)]
                )
        self.seeds.make_automaton()

    def _verified(
        self, normalized: str, candidates: set[tuple[LicenseNotice, int]]
    ) -> Iterator[tuple[int, int, int, LicenseNotice]]:
        """Yield `(edits, first word, last word, notice)` for each whole-word match near a candidate offset."""
        word_starts = list(
            itertools.accumulate(
                (len(word) + 1 for word in normalized.split(" ")), initial=0
            )
        )
        for notice, first_word in {
            (notice, n)
            for notice, offset in candidates
            for n in _indices_near(word_starts, offset, notice.max_edits)
        }:
            for end_word in _indices_near(
                word_starts,
                word_starts[first_word] + len(notice.phrase) + 1,
                notice.max_edits,
            ):
                span_text, patterns = (
                    normalized[word_starts[first_word] : word_starts[end_word] - 1],
                    self.patterns[notice],
                )
                if patterns[-1].fullmatch(span_text) and set(notice.intact) <= set(
                    span_text.split(" ")
                ):
                    edits = next(
                        n
                        for n, pattern in enumerate(patterns)
                        if pattern.fullmatch(span_text)
                    )
                    yield edits, first_word, end_word - 1, notice

    def _matches(self, text: str, normalized: str) -> list[tuple]:
        candidates = {
            (notice, text_offset - phrase_offset)
            for text_offset, entries in self.seeds.iter(normalized)
            for notice, phrase_offset in entries
        }
        matched_words, selected = set(), []
        for edits, first_word, last_word, notice in (
            sorted(self._verified(normalized, candidates)) if candidates else ()
        ):
            if matched_words.isdisjoint(
                span_words := {
                    (notice, word) for word in range(first_word, last_word + 1)
                }
            ):
                matched_words |= span_words
                selected.append(
                    (first_word, last_word, notice.label, notice.phrase, edits)
                )
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if selected else []
        )
        return [
            (*fields, first_word, word_spans[first_word][0], word_spans[last_word][1])
            for first_word, last_word, *fields in sorted(selected)
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        n_words, matches = [], []
        for text in texts.to_pylist():
            normalized = _normalize_text(text)
            n_words.append(normalized.count(" ") + bool(normalized))
            matches.append(self._matches(text, normalized))
        return arrays.build_struct_array(
            n_words=pa.array(n_words, pa.int64()),
            matches=pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS))),
        )


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each row's full text and return `doc_id`, `n_words` and the license notice `matches`, sorted by position.

    Each match has the notice's `label` and `phrase`, the number of `edits`, the index of its first `word`, and `start`
    and exclusive `end` offsets in code points of the original text. Matches cover whole words, defined as runs of ASCII
    letters, digits and non-ASCII characters. Differences in ASCII case or word separators do not count as edits.
    Overlapping matches of the same notice are deduplicated by fewest edits, then earliest start, then shortest length.

    Null text is treated as empty. Duplicate rows and null ids are preserved, and other columns are ignored. No shuffle
    is required.
    """
    scan_udf = batch_udf(_LicenseScanner(notices), _SCAN_SCHEMA)
    return docs.select("doc_id", scan_udf(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )
