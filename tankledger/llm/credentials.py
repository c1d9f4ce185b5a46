"""Detect passwords, keys and tokens in text, using estimated entropy to distinguish real secrets from placeholders.

Three fixed formats are always reported. Any other value in a credential context is reported only if its minimum-entropy
segmentation into words, dates, repeats, keyboard walks and brute force reaches a threshold. `your_password_here` and
`xxxxxxxxxxxxxxxx` therefore fall below it, even though both are long and the first has many distinct characters.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, when

from tankledger.llm import arrays
from tankledger.llm.frames import Batches, batch_udf, map_batches, sanitize_text
from tankledger.llm.guesses import LONGEST_WORD, EntropyEstimator, total_bits


class FormatRule(NamedTuple):
    """Reports the entire match as a secret if its `value` group has at least `least_length` characters."""

    kind: str
    pattern: str
    least_length: int = 0


class ContextRule(NamedTuple):
    """Reports the `value` group of a match as a secret if its estimated entropy is at least `least_bits`."""

    kind: str
    pattern: str
    least_bits: float


# Rule order breaks ties between spans with the same start offset.
FORMAT_RULES = (
    FormatRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    FormatRule("access", r"(?P<value>AKIA[A-Z0-9]{16,})"),
    FormatRule("hex", r"(?P<value>[0-9a-f]{24,})"),
)

# Credential keywords in English, German, Spanish and French.
_SECRET_NAME_PATTERN = (
    "(?i:pass(?:word|wd|phrase|code|wort)|pwd|kennwort|contraseña|mot de passe|secret|token|credentials?"
    "|(?:api|access|secret|private|auth|license)[-_ ]?key)"
)
_SECRET_VALUE_PATTERN = r"""["'`]?(?P<value>[^\s"'`]*[^\s"'`.,;:)\]}>])"""
# Explicit credential syntax uses a low threshold that excludes only trivial values. Prose uses a higher one, which
# also excludes any two or three words.
CONTEXT_RULES = (
    ContextRule(
        "setting",
        rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_SECRET_VALUE_PATTERN}""",
        30,
    ),
    ContextRule("url", r"://[^\s:/@]*:(?P<value>[^\s/@]+)@", 30),
    ContextRule(
        "option", rf"--{_SECRET_NAME_PATTERN}[ \t]+{_SECRET_VALUE_PATTERN}", 30
    ),
    ContextRule("element", rf"<{_SECRET_NAME_PATTERN}>(?P<value>[^\s<]+)</", 30),
    ContextRule(
        "header",
        r"(?:Bearer|(?i:authorization: *(?:basic|token))) +(?P<value>[\w+/.~-]*[\w+/~-]=*)",
        44,
    ),
    ContextRule(
        "prose",
        rf"{_SECRET_NAME_PATTERN} (?:is|was|ist|lautet|es|est):? +{_SECRET_VALUE_PATTERN}",
        44,
    ),
)

# Matches references to a secret stored elsewhere: variables, template fields, function calls and lookups.
_REFERENCE_PATTERN = re.compile(
    r"\$\{|\$[A-Z_][A-Z0-9_]*\Z|\{\{|%\(|<[A-Za-z_ -]+\Z|[a-z_]+(\.[a-z_]+)*[(\[]|process\.env\."
)
_SPAN_FIELDS = dict(
    kind=pa.string(),
    start=pa.int64(),
    end=pa.int64(),
    certain=pa.bool_(),
    bits=pa.float64(),
    patterns=pa.string(),
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean, bits: double, patterns: string>>"


def common_words(docs: DataFrame, size: int = 30_000, min_count: int = 10) -> list[str]:
    """Return the `size` most frequent words in the corpus, for use as an `EntropyEstimator` dictionary.

    Words are sorted by descending frequency, with ties in byte order. Only alphabetic words that occur at least
    `min_count` times are included, so that a secret cannot lower its own entropy estimate.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = arrays.unpack_strings(pc.ascii_lower(batch["text"]))
            words = arrays.split_words(
                data, offsets, arrays.alphanumeric_byte_mask(data)
            )
            counts = pa.record_batch(
                [words.vocabulary, np.bincount(words.ids)], ["word", "count"]
            )
            yield counts.filter(pc.utf8_is_alpha(words.vocabulary))

    counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_words,
        "word string, count bigint",
    )
    totals = (
        counts.filter(length("word").between(3, LONGEST_WORD))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top_words = (
        totals.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return [row.word for row in top_words.collect()]


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield `(row index, match)` for each leftmost match, prefiltering the texts with Arrow's regex engine."""
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        yield from (
            (row_idx, match)
            for match in re.finditer(pattern, texts[row_idx].as_py(), re.ASCII)
        )


def _find_secret_spans(
    guesser: EntropyEstimator, contexts: Sequence[ContextRule], texts: pa.Array
) -> list[list[tuple]]:
    def score_value(value: str) -> tuple[float, str]:
        if value not in score_cache:
            segments = guesser.segment(value)
            score_cache[value] = total_bits(segments), "+".join(
                dict.fromkeys(segment.pattern for segment in segments)
            )
        return score_cache[value]

    spans_by_row = [[] for _ in range(len(texts))]
    reported = set()
    score_cache = {}
    for format_rule in FORMAT_RULES:
        for row_idx, match in _matches(texts, format_rule.pattern):
            if len(match["value"]) >= format_rule.least_length:
                spans_by_row[row_idx].append(
                    (
                        format_rule.kind,
                        *match.span(),
                        True,
                        *score_value(match["value"]),
                    )
                )
                reported.add((row_idx, match.span("value")))
    for context_rule in contexts:
        for row_idx, match in _matches(texts, context_rule.pattern):
            value, value_span = match["value"], match.span("value")
            if (row_idx, value_span) in reported or _REFERENCE_PATTERN.match(value):
                continue
            if score_value(value)[0] >= context_rule.least_bits:
                spans_by_row[row_idx].append(
                    (context_rule.kind, *value_span, False, *score_value(value))
                )
                reported.add((row_idx, value_span))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _scan_batch(
    guesser: EntropyEstimator, contexts: Sequence[ContextRule], texts: pa.Array
) -> pa.Array:
    return pa.array(
        _find_secret_spans(guesser, contexts, texts), pa.list_(pa.struct(_SPAN_FIELDS))
    )


def _mask_batch(
    guesser: EntropyEstimator,
    contexts: Sequence[ContextRule],
    placeholder: str,
    texts: pa.Array,
) -> pa.Array:
    def mask_spans(text: str, spans: list[tuple]) -> Iterator[str]:
        cursor = 0
        for _, start, end, *_ in spans:
            if start >= cursor:
                yield text[cursor:start] + placeholder
            cursor = max(cursor, end)
        yield text[cursor:]

    spans_by_row = _find_secret_spans(guesser, contexts, texts)
    return pa.array(
        ["".join(mask_spans(*row)) for row in zip(texts.to_pylist(), spans_by_row)],
        pa.string(),
    )


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    contexts: Sequence[ContextRule] = CONTEXT_RULES,
) -> DataFrame:
    """Return `doc_id` and the `spans` of detected secrets for each row. `words` extends the estimator's dictionary.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, the value's estimated entropy in `bits`,
    and the `patterns` in its minimum-entropy segmentation. `certain` is true for `FORMAT_RULES` matches, which are
    leftmost and non-overlapping within a kind. A context rule reports a value only if no format rule or earlier context
    rule has reported it. Spans are sorted by start offset, then by rule order.

    Null text is treated as empty and has no spans. Texts and values are never truncated. Duplicate rows and null ids
    are preserved, and other columns are ignored. No shuffle is required.
    """
    scan_udf = batch_udf(
        partial(_scan_batch, EntropyEstimator(words), contexts), _SPANS_SCHEMA
    )
    return docs.select("doc_id", scan_udf(sanitize_text()).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    contexts: Sequence[ContextRule] = CONTEXT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each span detected by `scan_secrets` with `placeholder`, merging overlapping spans.

    Null texts and other columns are unchanged.
    """
    mask_udf = batch_udf(
        partial(_mask_batch, EntropyEstimator(words), contexts, placeholder), "string"
    )
    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_udf(sanitize_text()))
    )
