"""Remove boilerplate lines repeated across a host's documents, and reject documents that are mostly boilerplate.

Menus, footers and notices are detected by their document frequency within a site. Counting shuffles only hashes and
line numbers, and every count is aggregated by host and line, so a large host does not cause skew.
"""

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, least, lit, struct

from tankledger.llm import arrays
from tankledger.llm.frames import batch_udf, document_key, sanitize_text
from tankledger.operators.joins import broadcast_if_small, skew_join
from tankledger.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

_IGNORED_BYTES = (string.whitespace + string.punctuation).encode()
_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000")
_WORD_BYTES = ~arrays.byte_lookup_table(string.whitespace.encode())
_SYMBOL_BYTES = arrays.byte_lookup_table(b"#*$%&|<>")
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _line_hash(line: str) -> int | None:
    """Hash a line, ignoring case, digit values, whitespace and punctuation. Return None if it normalizes to empty."""
    normalized = (
        line.casefold().encode().translate(_DIGIT_NORMALIZATION_TABLE, _IGNORED_BYTES)
    )
    return xxhash.xxh64_intdigest(normalized) - 2**63 if normalized else None


def _line_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(map(_line_hash, text.split("\n"))) for text in texts.to_pylist()],
        pa.list_(pa.int64()),
    )


def _repeated_word_mask(words: arrays.Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    word_to_text = arrays.owners(words.bounds)
    starts = np.flatnonzero(word_to_text[2:] == word_to_text[:-2])
    ngram_ids = word_to_text[starts].astype(np.int64)
    for shift in range(3):
        extended_ids = ngram_ids * len(words.vocabulary) + words.ids[starts + shift]
        _, ngram_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        starts = starts[counts[ngram_ids] > 1]
        ngram_ids = ngram_ids[counts[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    words = arrays.split_words(data, offsets, _WORD_BYTES[data])
    whitespace_counts = np.diff(offsets) - arrays.range_sums(
        words.ends - words.starts, words.bounds
    )
    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return arrays.build_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(arrays.code_point_offsets(data, offsets))
        - whitespace_counts,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOL_BYTES[data]), offsets)
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines], np.int64
        ),
        n_repeat_words=arrays.range_sums(_repeated_word_mask(words), words.bounds),
    )


def _remove_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    words_removed = np.zeros(len(texts), np.int64)
    for row, indices in enumerate(line_numbers.to_pylist()):
        if indices:
            lines = dict(enumerate(cleaned_texts[row].split(b"\n")))
            words_removed[row] = sum(len(lines.pop(index).split()) for index in indices)
            cleaned_texts[row] = b"\n".join(lines.values())
    return arrays.build_struct_array(
        text=pa.array(cleaned_texts, pa.string()), words_removed=words_removed
    )


def frequent_lines(
    hashed_docs: DataFrame, max_share: float, least_limit: int, most_limit: int
) -> DataFrame:
    """Return (`host`, `line`) pairs whose document frequency exceeds the host's threshold, given hashed `lines`."""
    host_sizes = hashed_docs.groupBy("host").agg(count("*").alias("host_documents"))
    line_counts = hashed_docs.selectExpr(
        "host", "explode(array_distinct(array_compact(lines))) AS line"
    )
    line_counts = line_counts.groupBy("host", "line").agg(count("*").alias("documents"))
    candidates = skew_join(
        line_counts.filter(col("documents") > least_limit),
        host_sizes,
        ["host"],
        ["line"],
    )
    return candidates.filter(
        col("documents") > least(col("host_documents") * max_share, lit(most_limit))
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = 0.05,
    least_limit: int = 3,
    most_limit: int = 20,
    min_retained_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, original text metrics, quality flags, and `text` with boilerplate lines removed.

    A line is removed everywhere in a host's documents if its document frequency exceeds the host's threshold:
    `max_share` of its document count, clamped between `least_limit` and `most_limit`. A document is `depleted` if
    less than `min_retained_share` of its words remain. It is `base_failed` if the original has fewer than `min_words`
    words, or more than `max_repeat_percent` percent of them in repeated trigrams. Otherwise it is `kept`.

    Words are split on ASCII whitespace. Null text is treated as empty, so it fails. Null hosts are grouped together.
    Rows with the same id, text and host count as one document and get the same result. Other columns are ignored.
    """
    host_key = struct(col(host_col).alias("name")).alias("host")
    texts = docs.select(
        host_key, document_key().alias("document"), sanitize_text().alias("text")
    )
    hashed_docs = texts.select(
        "host",
        "document",
        batch_udf(_line_hashes, "array<bigint>")("text").alias("lines"),
    )
    hashed_docs = materialize_to_parquet(hashed_docs.distinct())
    boilerplate = frequent_lines(
        hashed_docs, max_share, least_limit, most_limit
    ).select("host", "line")
    lines = hashed_docs.selectExpr(
        "host", "document", "posexplode(lines) AS (number, line)"
    )
    removals = skew_join(
        lines, boilerplate, ["host", "line"], ["document", "number"], "left_semi"
    )
    removals, n_docs, n_lines = checkpoint_with_metrics(
        removals.groupBy("host", "document").agg(
            collect_list("number").alias("numbers")
        ),
        "count(*)",
        "coalesce(sum(size(numbers)), 0)",
    )
    # For the broadcast size estimate, 16 line numbers take as much space as one row.
    metrics = texts.join(
        broadcast_if_small(removals, n_docs + n_lines // 16),
        ["host", "document"],
        "left",
    ).select(
        "document.doc_id",
        batch_udf(_compute_text_metrics, _METRICS_SCHEMA)("text").alias("whole"),
        expr("bigint(coalesce(array_size(numbers), 0)) AS lines_removed"),
        batch_udf(_remove_lines, "text string, words_removed bigint")(
            "text", "numbers"
        ).alias("rest"),
    )
    n_words = col("whole.n_words")
    base_failed = (n_words < min_words) | (
        100 * col("whole.n_repeat_words") > max_repeat_percent * n_words
    )
    depleted = n_words - col("rest.words_removed") < min_retained_share * n_words
    flags = [
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
    ]
    return metrics.select(
        "doc_id", "whole.*", *flags, "lines_removed", "rest.words_removed", "rest.text"
    )
