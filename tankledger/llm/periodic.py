"""Detect periodic runs of words (tandem repeats) in text and collapse each run to its first period.

These runs come from looping text generators, spam and broken templates. A *run* is a word sequence with smallest
period `q` that contains at least two full periods and cannot be extended in either direction.

Short periods are found by comparing the text with itself at each lag. Longer periods use seed-and-extend, one scale
at a time. A run's first and second periods start with the same window, so their minimizers (Roberts et al., 2004)
have the same offset and are exactly one period apart. Each such pair is a seed, which is extended in both
directions. N-grams use exact IDs instead of hashes, so there are no false negatives or false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tankledger.llm import arrays
from tankledger.llm.frames import batch_udf, sanitize_text

# The scale with k-word n-grams finds periods in [2k, 4k). The smallest scale uses n-grams of 2 ** 3 words.
MIN_SCALE = 3

_RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_WORD_BYTES = ~arrays.byte_lookup_table(b" \t\n\v\f\r")
_UNIQUE = -1


def _assign_repeat_ids(
    size: int, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return `size + 1` IDs. Positions with the same repeated key share an ID, and all others get `_UNIQUE`."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeat_ids = np.full(size + 1, _UNIQUE, np.int32)
    repeat_ids[positions] = np.where(np.bincount(codes)[codes] > 1, codes, _UNIQUE)
    return repeat_ids


def _repeated_ngram_ids(words: arrays.Words) -> list[np.ndarray]:
    """For n = 1, 2, 4, ..., return the ID of the n-gram starting at each word, if it repeats within its document.

    An n-gram can only repeat if both of its halves do, so ordinary prose is pruned after a few doublings. N-grams that
    cross a document boundary never repeat, which confines all later steps to a single document.
    """
    size = len(words.ids)
    ids_by_level = [
        _assign_repeat_ids(
            size,
            np.arange(size),
            arrays.owners(words.bounds).astype(np.int64) << 32 | words.ids,
        )
    ]
    while True:
        half_ids = ids_by_level[-1]
        half_len = 1 << len(ids_by_level) - 1
        starts = np.flatnonzero(
            (half_ids[:-half_len] != _UNIQUE) & (half_ids[half_len:] != _UNIQUE)
        )
        if not len(starts):
            return ids_by_level
        ids_by_level.append(
            _assign_repeat_ids(
                size,
                starts,
                half_ids[starts].astype(np.int64) << 32 | half_ids[starts + half_len],
            )
        )


def _lag_scan(word_ids: np.ndarray, lag: int) -> np.ndarray:
    """Return the start, end and period of each maximal span in which words `lag` positions apart are equal."""
    is_match = (word_ids[:-lag] == word_ids[lag:]) & (word_ids[lag:] != _UNIQUE)
    start, end = (
        np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(-1, 2).T
    )
    return np.stack([start, end + lag, np.full_like(start, lag)])


def _minimizers(ngram_ids: np.ndarray, scale: int) -> np.ndarray:
    """Return the position of the minimum-hash n-gram in each window of `2 ** scale` n-grams that all repeat."""
    positions = np.flatnonzero(ngram_ids != _UNIQUE)
    min_keys = (
        ngram_ids[positions].astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32 << 32
    ) | positions.astype(np.uint64)
    for level in range(scale):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    max_offset = (1 << scale) - 1
    minimizers = (
        min_keys[positions[max_offset:] - positions[:-max_offset] == max_offset]
        .astype(np.uint32)
        .astype(np.int64)
    )
    return minimizers[arrays.run_bounds(minimizers)[:-1]]


def _find_seed_pairs(
    ngram_ids: np.ndarray, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of pairs of equal minimizers whose distance is in this scale's period range.

    Inside a run with a shorter period, equal minimizers form a chain with a small fixed stride, and pairing them all
    would take quadratic time. However, any pair can be shifted left within its run until one member is the head of
    its chain. So only chain heads are used as probes, and any search range contains few heads of the same n-gram.
    """
    positions = _minimizers(ngram_ids, scale)
    ngram_len = 1 << scale
    if not len(positions):
        return
    sorted_keys = np.sort(ngram_ids[positions].astype(np.int64) << 32 | positions)
    gaps = np.diff(sorted_keys, prepend=-(1 << 32))
    ngram_bounds = arrays.run_bounds(sorted_keys >> 32)
    strides = np.repeat(
        np.minimum.reduceat(gaps, ngram_bounds[:-1]), np.diff(ngram_bounds)
    )
    heads = sorted_keys[(gaps > strides) | (strides > ngram_len)]
    for start_offset, end_offset in [
        (2 * ngram_len, 4 * ngram_len),
        (1 - 4 * ngram_len, 1 - 2 * ngram_len),
    ]:
        lo, hi = np.searchsorted(
            sorted_keys, [heads + start_offset, heads + end_offset]
        )
        bounds = arrays.lengths_to_offsets(hi - lo)
        head_idx = arrays.owners(bounds)
        pairs = (
            np.stack(
                [
                    heads[head_idx],
                    sorted_keys[(lo - bounds[:-1])[head_idx] + np.arange(bounds[-1])],
                ]
            )
            & 0xFFFFFFFF
        )
        yield pairs.min(axis=0), pairs.max(axis=0)


def _extend_seeds(
    ids_by_level: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Extend each seed to the maximal span with period `right - left`, and return its start, end and period."""
    start, end, period = left, right, right - left
    for level, ids in reversed(list(enumerate(ids_by_level))):
        new_start = np.maximum(start - (1 << level), -1)
        start = np.where(
            (ids[new_start] != _UNIQUE) & (ids[new_start] == ids[new_start + period]),
            new_start,
            start,
        )
        end = np.where(
            (ids[end] != _UNIQUE) & (ids[end] == ids[end - period]),
            end + (1 << level),
            end,
        )
    return np.stack([start, end, period])


def _find_runs(words: arrays.Words, min_length: int) -> np.ndarray:
    """Return the start, end and period of every run in the batch, sorted by start and then period."""

    def filter_by_length(spans: np.ndarray) -> np.ndarray:
        return spans[:, spans[1] - spans[0] >= np.maximum(2 * spans[2], min_length)]

    ids_by_level = _repeated_ngram_ids(words)
    runs = [
        filter_by_length(_lag_scan(ids_by_level[0], lag))
        for lag in range(1, 2 << MIN_SCALE)
    ]
    for scale in range(MIN_SCALE, len(ids_by_level)):
        runs += [
            filter_by_length(_extend_seeds(ids_by_level, *seeds))
            for seeds in _find_seed_pairs(ids_by_level[scale], scale)
        ]
    runs = np.concatenate(runs, axis=1)
    # Deduplicate runs also found at multiples of their period. For equal starts, the longer run has the longer period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, arrays.run_bounds(runs[0], runs[1])[:-1]]


def _detect_runs_batch(min_length: int, texts: pa.Array) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    words = arrays.split_words(data, offsets, _WORD_BYTES[data])
    start, end, period = _find_runs(words, min_length)
    run_bounds = np.searchsorted(start, words.bounds)
    n_bins = len(words.ids) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(start + period, minlength=n_bins)
            - np.bincount(end, minlength=n_bins)
        )[:-1]
        == 0
    )
    retained_words = words.vocabulary.take(words.ids[keep_mask])
    return arrays.build_struct_array(
        n_words=np.diff(words.bounds),
        runs=arrays.build_struct_lists(
            run_bounds,
            start=start - words.bounds[arrays.owners(run_bounds)],
            length=end - start,
            period=period,
        ),
        collapsed=pc.binary_join(
            pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(keep_mask)[words.bounds], retained_words
            ),
            " ",
        ),
    )


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, all `runs` of at least `min_length` words, and the `collapsed` text.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based `start` word index, and a
    `length` and `period` in words. Runs may overlap or nest, and are sorted by start and then period. The collapsed
    text drops every word that any run covers after its first period, and joins the rest with single spaces.

    Null text is treated as empty: it has no runs and collapses to "". Texts are searched in full, with no limit on
    text length or period, in O(n log² n) worst-case time. Duplicate rows and null IDs are preserved, and other
    columns are ignored. No shuffle is required.
    """
    detect_udf = batch_udf(partial(_detect_runs_batch, min_length), _RUNS_SCHEMA)
    return docs.select("doc_id", detect_udf(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Reduce each row of `find_periodic_runs` to a compact summary for storage and comparison.

    The summary has `n_runs`, the longest run with its repeat count in thousandths, and SHA-256 digests of all runs and
    of the collapsed text. Ties for longest go to the first run. With no runs, the four longest-run columns are null.
    """
    longest_run_sql = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return runs_df.selectExpr("*", longest_run_sql).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
