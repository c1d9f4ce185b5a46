"""Score documents with a distributed stupid-backoff n-gram model (Brants et al., 2007).

The plan is relational: explode the documents into n-grams, aggregate them into a hash-partitioned count table, join
the exploded n-grams to that table, and sum the log scores per document.

Two optimizations reduce the cost. First, documents are grouped into blocks and n-grams are pre-aggregated per block,
so frequent words do not skew the shuffle. Second, a block's n-grams for one shard of the table are shuffled as a
single row of packed columns, a *cell*, at about six bytes per n-gram instead of forty per row. An n-gram's key is its
full 64-bit hash. A cell's keys are sorted, so their high bits compress well with delta encoding.

The numbers of blocks and shards both grow with the corpus, which would shrink cells to single n-grams, so each task's
fan-out is capped. If there are more shards than the cap, a block's cells cover ranges of shards and pass through
*relays*: intermediate tasks that each aggregate one hash range of several blocks and split it into finer ranges. The
lookup results return along the same route.
"""

import itertools
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, exp, expr, lit, pmod, try_divide, xxhash64

from tankledger.llm import arrays
from tankledger.llm.frames import batch_udf, sanitize_text, salt_duplicate_rows
from tankledger.operators.joins import spread

# Pseudo-count used to score out-of-vocabulary words.
UNSEEN_COUNT = 0.5

_CELL_SCHEMA = (
    "block int, shard int, low_bytes binary, high_steps binary, counts binary"
)
_LOOKUP_RESULT_SCHEMA = "block int, shard int, counts binary"
_SCORE_SCHEMA = "n_words bigint, log_score double, matched array<bigint>"
# The low bytes of a key are effectively random even when keys are sorted, so they are stored uncompressed.
_LOW_BYTES = 5


class _Block(NamedTuple):
    """A tokenized block: each word's hash, the index of its text, and its position in that text."""

    hashes: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def read(cls, docs: pa.Table) -> "_Block":
        decompress = zstandard.ZstdDecompressor().decompress
        data, offsets = arrays.unpack_strings(
            pa.array(map(decompress, docs["packed"].to_pylist()), pa.large_binary())
        )
        words = arrays.split_words(data, offsets, arrays.alphanumeric_byte_mask(data))
        vocabulary = pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
        text_ids = arrays.owners(words.bounds)
        return cls(
            hashes[words.ids],
            text_ids,
            (np.arange(len(text_ids)) - words.bounds[text_ids]).astype(np.int32),
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each word that has enough context. Length 0 is used for the total word count."""
        ngram_hashes = np.full(len(self.hashes), length, np.uint64)
        for lag in range(length):
            ngram_hashes ^= np.roll(self.hashes, lag)
            ngram_hashes *= 0x9E3779B97F4A7C15
            ngram_hashes ^= ngram_hashes >> 32
        return ngram_hashes[self.position >= length - 1]


def _build_cells(
    block: int,
    shards: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    """Encode sorted keys and their counts as one cell per range in `bounds`."""
    low_bytes = (
        keys.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :_LOW_BYTES]
        .ravel()
    )
    high_bits = keys >> 8 * _LOW_BYTES
    ranges = list(map(slice, bounds, bounds[1:]))
    return pa.table(
        dict(
            block=np.full(len(shards), block, np.int32),
            shard=np.int32(shards),
            low_bytes=arrays.pack_strings(low_bytes, bounds * _LOW_BYTES, pa.binary()),
            high_steps=arrays.compress_int_lists(
                np.diff(high_bits[cell], prepend=np.uint64(0)) for cell in ranges
            ),
            counts=arrays.compress_int_lists(counts[cell] for cell in ranges),
        )
    )


def _shard_by_hash_range(
    block: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Partition sorted keys into cells by splitting the hash space into `num_shards` equal ranges."""
    shard_ids = (keys >> 32) * num_shards >> 32
    bounds = arrays.run_bounds(shard_ids)
    return _build_cells(block, shard_ids[bounds[:-1]], keys, counts, bounds)


def _decode_keys(cells: pa.Table) -> np.ndarray:
    low_bytes = np.pad(
        arrays.unpack_strings(cells["low_bytes"])[0].reshape(-1, _LOW_BYTES),
        [(0, 0), (0, 8 - _LOW_BYTES)],
    )
    high_bits = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *map(np.cumsum, arrays.decompress_int_lists(cells["high_steps"])),
        ]
    )
    return high_bits << 8 * _LOW_BYTES | low_bytes.view("<u8").ravel()


def _decode_counts(cells: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *arrays.decompress_int_lists(cells["counts"])]
    ).view(np.int64)


def _sum_counts_by_key(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of the cells and the total count for each key."""
    keys, inverse = np.unique(_decode_keys(cells), return_inverse=True)
    return keys, np.bincount(inverse, _decode_counts(cells)).astype(np.int64)


def _build_lookup_results(cells: pa.Table, counts: np.ndarray) -> pa.Table:
    """Pack `counts` into one result row per cell. Keys are omitted because counts match them by position."""
    bounds = arrays.unpack_strings(cells["low_bytes"])[1] // _LOW_BYTES
    packed_counts = arrays.compress_int_lists(
        counts[cell] for cell in map(slice, bounds, bounds[1:])
    )
    return cells.select(["block", "shard"]).append_column("counts", packed_counts)


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the compressed texts with their assigned `block`, and their total uncompressed size in bytes."""
    spark = docs.sparkSession

    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                zstandard.ZstdCompressor(1).compress,
                texts.cast(pa.binary()).to_pylist(),
            ),
            pa.binary(),
        )

    df = docs.select(
        xxhash64("doc_id", "text").alias("draw"),
        "doc_id",
        sanitize_text().alias("text"),
    )
    df, total_bytes = salt_duplicate_rows(
        df, df.selectExpr("draw", "octet_length(text) + 8 AS weight"), block_bytes
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    block = pmod("draw", lit(num_blocks)).cast("int").alias("block")
    compressed = df.select(
        block, "doc_id", batch_udf(compress, "binary")("text").alias("packed")
    )
    return spread(compressed, "block"), total_bytes


def _explode_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count each block's distinct n-grams of every length up to `order`, and pack them into cells."""

    def count_ngrams(docs: pa.Table) -> pa.Table:
        block = _Block.read(docs)
        by_length = (
            np.unique(block.grams(length), return_counts=True)
            for length in range(order + 1)
        )
        hashes, counts = map(np.concatenate, zip(*by_length))
        sort_order = np.argsort(hashes, kind="stable")
        return _shard_by_hash_range(
            docs["block"][0].as_py(), hashes[sort_order], counts[sort_order], num_shards
        )

    return blocks.groupBy("block").applyInArrow(count_ngrams, _CELL_SCHEMA)


def _merge_and_reshard(relay_cells: DataFrame, num_shards: int) -> DataFrame:
    """Sum each relay's counts by key and reshard them into the finer hash ranges of `num_shards` shards."""

    def merge(cells: pa.Table) -> pa.Table:
        return _shard_by_hash_range(
            cells["relay"][0].as_py(), *_sum_counts_by_key(cells), num_shards
        )

    return relay_cells.groupBy("relay", "shard").applyInArrow(merge, _CELL_SCHEMA)


def _route_to_shards(
    blocks: DataFrame, order: int, fan_out: int, hops: int
) -> list[DataFrame]:
    """Return the n-gram cells after each shuffle hop: the relay stages, then the final `fan_out ** hops` shards.

    A relay receives `1 / fan_out` of the n-grams of `fan_out` blocks, so it is the size of a block and acts as one.
    """
    cells = _explode_ngrams(blocks, order, fan_out)
    stages = []
    for hop in range(2, hops + 1):
        stages.append(
            spread(
                cells.withColumn("relay", expr(f"int(block DIV {fan_out})")),
                "relay",
                "shard",
            )
        )
        cells = _merge_and_reshard(stages[-1], fan_out**hop)
    return [*stages, spread(cells, "shard")]


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Build one cell per shard with the corpus counts, sorted by key, of n-grams seen at least `min_count` times."""

    def aggregate_shard(cells: pa.Table) -> pa.Table:
        keys, counts = _sum_counts_by_key(cells)
        keys = keys[counts >= min_count]
        counts = counts[counts >= min_count]
        return _build_cells(
            -1, cells["shard"][:1].to_numpy(), keys, counts, np.array([0, len(keys)])
        )

    return exploded.groupBy("shard").applyInArrow(aggregate_shard, _CELL_SCHEMA)


def _group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with fresh column IDs, so that a DataFrame can be cogrouped with one derived from it."""
    return df.toDF(*df.columns).groupBy(*keys)


def _lookup_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Look up the keys of each exploded cell in the count table. Missing keys get a count of 0."""

    def look_up(cells: pa.Table, shard: pa.Table) -> pa.Table:
        shard_keys = pa.array(_decode_keys(shard))
        indices = (
            pc.index_in(_decode_keys(cells), shard_keys)
            .fill_null(len(shard_keys))
            .to_numpy()
        )
        return _build_lookup_results(
            cells, np.append(_decode_counts(shard), 0)[indices]
        )

    return (
        _group_for_cogroup(exploded, "shard")
        .cogroup(_group_for_cogroup(count_table, "shard"))
        .applyInArrow(look_up, _LOOKUP_RESULT_SCHEMA)
    )


def _route_results_back(
    relay_cells: DataFrame, results: DataFrame, fan_out: int
) -> DataFrame:
    """Map the lookup results for each relay's output cells back to its input cells."""

    def scatter_results(cells: pa.Table, child_results: pa.Table) -> pa.Table:
        _, inverse = np.unique(_decode_keys(cells), return_inverse=True)
        return _build_lookup_results(
            cells, _decode_counts(child_results.sort_by("part"))[inverse]
        )

    results = results.selectExpr(
        "block AS relay",
        f"int(shard DIV {fan_out}) AS shard",
        "shard AS part",
        "counts",
    )
    return (
        _group_for_cogroup(relay_cells, "relay", "shard")
        .cogroup(_group_for_cogroup(results, "relay", "shard"))
        .applyInArrow(scatter_results, _LOOKUP_RESULT_SCHEMA)
    )


def _counts_at_words(
    block: _Block, results: pa.Table, order: int, leave_one_out: bool
) -> list[np.ndarray]:
    """Return, per length, the model's count of the n-gram ending at each word, or 0 if the context is too short."""
    distinct, ids_by_length = [], []
    for length in range(order + 1):
        hashes, ngram_ids = np.unique(block.grams(length), return_inverse=True)
        ids_by_length.append((ngram_ids + sum(map(len, distinct))).astype(np.int32))
        distinct.append(hashes)
    sort_order = np.argsort(np.concatenate(distinct), kind="stable")
    totals = np.empty(len(sort_order), np.int64)
    counts_by_length = []
    totals[sort_order] = _decode_counts(results.sort_by("shard"))
    for length, ngram_ids in enumerate(ids_by_length):
        has_context = block.position >= length - 1
        counts = np.zeros(len(block.text), np.int64)
        counts[has_context] = totals[ngram_ids]
        if leave_one_out:
            by_ngram = np.sort(
                ngram_ids.astype(np.int64) << 32 | np.flatnonzero(has_context)
            )
            positions = by_ngram.astype(np.uint32)
            in_doc_counts = np.diff(
                arrays.run_bounds(by_ngram >> 32, block.text[positions])
            )
            counts[positions] -= np.repeat(in_doc_counts, in_doc_counts)
        counts_by_length.append(counts)
    return counts_by_length


def score_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = 8 << 20,
    shard_bytes: int = 2 << 20,
    max_fan_out: int = 1 << 14,
) -> DataFrame:
    """Score each row's full text, returning `doc_id`, `n_words`, `log_score` (natural log), `perplexity` and `matched`.

    A word's score is the count of the longest known n-gram ending at it, divided by the count of that n-gram's
    context, times `alpha` for each backoff step. `matched[n]` is the number of words scored by an n-gram of length n,
    and `matched[0]` is the number of out-of-vocabulary words. Words are lowercased runs of letters and digits.

    Counts come from all of `corpus`. If it is omitted, scoring is leave-one-out: each row uses the counts of all
    *other* rows, so that a text does not inflate its own score. Duplicate rows and texts still count toward each
    other. A text that is null or has no words gets a log score of 0 and a null perplexity. Null IDs are preserved,
    and other columns are ignored.

    A task holds the n-grams of about `block_bytes` of text, and a shard those of about `shard_bytes`. A block or relay
    writes at most `max_fan_out` cells. These three settings do not affect the scores.
    """
    if max_fan_out < 2:
        raise ValueError("A block must be able to write to two shards.")
    leave_one_out = corpus is None
    blocks, docs_bytes = _assign_blocks(docs, block_bytes)
    corpus_blocks, corpus_bytes = (
        (blocks, 0) if leave_one_out else _assign_blocks(corpus, block_bytes)
    )
    num_shards = max(
        math.ceil((docs_bytes + corpus_bytes) / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hops = next(hops for hops in itertools.count(1) if max_fan_out**hops >= num_shards)
    fan_out = min(math.ceil(num_shards ** (1 / hops)), max_fan_out)
    *relay_stages, exploded = _route_to_shards(blocks, order, fan_out, hops)
    corpus_cells = (
        exploded
        if leave_one_out
        else _route_to_shards(corpus_blocks, order, fan_out, hops)[-1]
    )
    # With leave-one-out scoring, an n-gram seen once occurs in no other row, so pruning it does not affect any score.
    results = _lookup_counts(
        exploded, _build_count_table(corpus_cells, 2 if leave_one_out else 1)
    )
    for cells in reversed(relay_stages):
        results = _route_results_back(cells, results, fan_out)

    def score_documents(texts: pa.Table, block_results: pa.Table) -> pa.Table:
        block = _Block.read(texts)
        counts = _counts_at_words(block, block_results, order, leave_one_out)
        ratio = np.maximum(counts[1], UNSEEN_COUNT) / np.maximum(counts[0], 1)
        matched = np.int8(counts[1] > 0)
        for length in range(2, order + 1):
            hits = np.flatnonzero((counts[length] > 0) & (matched == length - 1))
            hit_counts = counts[length][hits]
            ratio[hits], matched[hits] = (
                hit_counts / np.maximum(counts[length - 1][hits - 1], hit_counts),
                length,
            )
        backoff_steps = np.minimum(block.position + 1, order) - np.maximum(matched, 1)
        log_score = np.bincount(
            block.text, np.log(ratio) + backoff_steps * math.log(alpha), len(texts)
        )
        matches_by_length = np.bincount(
            block.text * (order + 1) + matched, minlength=len(texts) * (order + 1)
        )
        return pa.table(
            dict(
                doc_id=texts["doc_id"],
                n_words=np.bincount(block.text, minlength=len(texts)),
                log_score=log_score.astype(np.float64),
                matched=pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * (order + 1), matches_by_length
                ),
            )
        )

    cogrouped = _group_for_cogroup(blocks, "block").cogroup(
        _group_for_cogroup(results, "block")
    )
    scores = cogrouped.applyInArrow(
        score_documents, f"doc_id {dict(blocks.dtypes)['doc_id']}, {_SCORE_SCHEMA}"
    )
    perplexity = exp(try_divide(-col("log_score"), "n_words")).alias("perplexity")
    return scores.select("doc_id", "n_words", "log_score", perplexity, "matched")
