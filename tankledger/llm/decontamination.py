"""Detect training documents that contain benchmark passages, allowing for word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at a mask's 1 positions and ignores those at its 0 positions.
A seed shared by a document and a benchmark item is a hit, which is verified by comparing the surrounding words.
The implementation uses only SQL functions and never shuffles the full corpus: document seeds are prefiltered with a
Bloom filter of the benchmark seeds, whose size is bounded regardless of the benchmark size.

Boilerplate shared by many items, such as an instruction, would cause a many-to-many join with the documents that
quote it. Around these *hot* seeds, both sides are rehashed with one mask per combination of substitution positions.
Equal hashes then imply an overlap, so items can be aggregated by hash before the join and the cost stays linear.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tankledger.llm.frames import document_key, match_documents, sanitize_text
from tankledger.operators.joins import skew_join, union_all
from tankledger.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, the kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = r"\u0E01-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FA\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
# The Bloom filter is a table of at most 2 ** 21 64-bit slots. Each seed maps to one slot and four bits within it.
_BLOOM_SLOT_EXPR = "shiftrightunsigned(seed, 43)"
_BLOOM_BITS_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12, 18)
)
# Long texts are split into overlapping tiles of this many words, so that no seed row references the full text.
_TILE_WORDS = 512


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches, or a whole shorter item.

    Items with fewer than `min_words` words are *short*: they can match by chance, so they are reported separately.
    The masks are validated to ensure that every overlap produces a hit, regardless of its substitution positions.
    A seed is hot if it occurs more than `crowd` times in the benchmark.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: Sequence[str] = ("1101111", "110010111")
    crowd: int = 32

    def __post_init__(self) -> None:
        if (
            any(mask.strip("0") != mask for mask in self.masks)
            or min(map(len, self.masks)) > self.least_matches
        ):
            raise ValueError(
                "Masks must begin and end with 1, and one of them must fit into the shortest overlap."
            )
        seeds = [
            {start + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted}."
                )

    @property
    def least_matches(self) -> int:
        return min(self.min_words, self.window - self.substitutions)

    @property
    def margin(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(
    texts: DataFrame,
    source_key: Column,
    rule: OverlapRule,
    padding: int,
    masks: Sequence[str] = (),
) -> DataFrame:
    """Generate one `seed` per `mask` at each word, located at offset `step` in a `tile` starting at word `origin`.

    Words are represented by their hashes. Both ends of the text are padded with `padding`, which must differ between
    documents and benchmark items so that it never matches.
    """
    word_hashes = transform(
        regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )
    margin = rule.margin
    context_size = rule.margin + rule.window
    seed_exprs = [
        f"xxhash64({mask_idx}, {', '.join(f'tile[step + {margin + offset}]' for offset in _set_bit_positions(mask))})"
        for mask_idx, mask in enumerate(masks or rule.masks)
    ]
    return (
        texts.select(source_key.alias("owner"), word_hashes.alias("words"))
        .selectExpr(
            "owner",
            "size(words) AS n_words",
            f"concat(array_repeat({padding}L, {margin}), words, array_repeat({padding}L, {rule.window})) AS padded",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(n_words - 1, 0), {_TILE_WORDS})) AS origin",
        )
        .selectExpr(
            "owner",
            "n_words",
            "origin",
            f"slice(padded, origin + 1, {_TILE_WORDS + context_size}) AS tile",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(tile) - {context_size + 1}, 0))) AS step",
        )
        .selectExpr("*", f"posexplode(array({', '.join(seed_exprs)})) AS (mask, seed)")
    )


def _with_context_words(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    context_expr = f"slice(tile, step + 1, {rule.margin + rule.window}) AS around"
    return seeds.selectExpr(
        "seed", "owner", "origin + step AS position", context_expr, "n_words"
    )


def _rename_as_item_columns(seeds: DataFrame) -> DataFrame:
    column_mapping = {
        "owner": "item_id",
        "position": "item_position",
        "around": "item_around",
        "n_words": "item_words",
    }
    return seeds.withColumnsRenamed(column_mapping)


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits that are part of an overlap and return the first and last matching word positions per alignment."""
    match_mask_expr = " | ".join(
        f"if(around[{n}] = item_around[{n}], {1 << n}L, 0L)"
        for n in range(rule.margin + rule.window)
    )
    window_exprs = ", ".join(
        f"same & {(2**rule.window - 1) << start}L" for start in range(rule.margin + 1)
    )
    return (
        hits.withColumn("same", expr(match_mask_expr))
        .withColumn("matches", expr(f"explode(array({window_exprs}))"))
        .filter(
            f"bit_count(matches) >= least({rule.window - rule.substitutions}, item_words)"
        )
        .groupBy("owner", "item_id", expr("position - item_position AS alignment"))
        .agg(
            expr(
                f"min(position - {rule.margin} + bit_count((matches & -matches) - 1)) AS first_word"
            ),
            expr(
                f"max(position - {rule.margin} + length(bin(matches)) - 1) AS last_word"
            ),
        )
    )


def _window_signatures(
    seeds: DataFrame, rule: OverlapRule, min_words_expr: str
) -> DataFrame:
    """For each window `start` around the seeds, compute a `signature` per word subset that qualifies as an overlap.

    Each subset includes the window's first word, and either omits `rule.substitutions` words or covers a whole
    shorter item.
    """
    gap_combinations = itertools.combinations(range(1, rule.window), rule.substitutions)
    bitmasks = [
        2**rule.window - 1 - sum(1 << offset for offset in gaps)
        for gaps in gap_combinations
    ]
    bitmasks += [
        2**length - 1
        for length in range(rule.min_words, rule.window - rule.substitutions)
    ]
    masked_word_exprs = ", ".join(
        f"words[{offset}] * bit_get(choice, {offset})" for offset in range(rule.window)
    )
    return (
        seeds.selectExpr("*", f"explode(sequence(0, {rule.margin})) AS shift")
        .selectExpr(
            "owner",
            f"position - {rule.margin} + shift AS start",
            f"slice(around, shift + 1, {rule.window}) AS words",
            f"least({rule.window - rule.substitutions}, {min_words_expr}) AS needed",
        )
        .distinct()
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{bitmask}L' for bitmask in bitmasks)})) AS choice",
        )
        .filter("bit_count(choice) >= needed")
        .selectExpr(
            "owner", "start", f"xxhash64(choice, {masked_word_exprs}) AS signature"
        )
    )


def _representative_alignments(
    candidate_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Align documents with the smallest item per signature around hot seeds, counting its occurrences as `places`."""
    first_item = expr("min(struct(owner AS item_id, start)) AS first")
    item_signatures = (
        _window_signatures(item_seeds, rule, "n_words")
        .groupBy("signature")
        .agg(first_item, count("*").alias("places"))
    )
    return (
        skew_join(
            _window_signatures(candidate_seeds, rule, str(rule.min_words)),
            item_signatures,
            ["signature"],
            ["owner", "start"],
        )
        .groupBy("owner", "first.item_id", expr("start - first.start AS alignment"))
        .agg(F.max("places").alias("places"))
    )


def _hits_for_alignments(
    alignments: DataFrame,
    candidate_seeds: DataFrame,
    item_seeds: DataFrame,
    item_rows: int,
) -> DataFrame:
    """Return hits for the given alignments only. Per alignment, each item seed joins to one document position."""
    # Wrap the id in a struct to make the join null-safe.
    item_key = struct("item_id").alias("item")
    alignments = alignments.select("owner", item_key, "alignment").distinct()
    item_seeds = _rename_as_item_columns(item_seeds).select("*", item_key)
    aligned_seeds = skew_join(
        alignments, item_seeds, ["item"], ["owner"], side_rows=item_rows
    )
    aligned_seeds = aligned_seeds.withColumn(
        "position", expr("alignment + item_position")
    )
    return aligned_seeds.join(candidate_seeds.distinct(), ["owner", "position", "seed"])


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each overlap between a `document` and an `item_id`, with its matching `first_word` and `last_word`.

    Items that overlap a document only around hot seeds, and on the same words, are merged: the smallest id represents
    the group and `places` counts its benchmark occurrences. Every word that is part of an overlap is still reported.

    Words are lowercased alphanumeric runs, or single characters in scripts without spaces. Positions are zero-based.
    """
    item_seeds = _generate_seeds(
        benchmark.select("item_id", "text").distinct(), col("item_id"), rule, padding=0
    )
    is_valid_seed = f"n_words >= {rule.min_words} AND position + {min(map(len, rule.masks))} <= n_words"
    item_seeds = materialize_to_parquet(
        _with_context_words(item_seeds, rule).filter(is_valid_seed)
    )
    bloom_filter = item_seeds.groupBy(expr(f"{_BLOOM_SLOT_EXPR} AS slot")).agg(
        expr(f"bit_or({_BLOOM_BITS_EXPR}) AS bits")
    )
    might_contain = expr(
        f"slot = {_BLOOM_SLOT_EXPR} AND (~bits & ({_BLOOM_BITS_EXPR})) = 0"
    )
    candidate_seeds = _generate_seeds(docs, document_key(), rule, padding=1).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )
    candidate_seeds = materialize_to_parquet(
        _with_context_words(candidate_seeds, rule).drop("n_words")
    )
    # Scale the size estimate: context words make each item row as large as four narrow rows.
    item_rows = 4 * item_seeds.count()
    salt_cols = ["owner", "position"]
    hot_seeds = (
        item_seeds.groupBy("seed")
        .count()
        .filter(col("count") > rule.crowd)
        .select("seed")
    )
    hot_seeds, hot_seed_count = checkpoint_with_metrics(hot_seeds, "count(*)")

    def filter_by_hot_seeds(seeds: DataFrame, how: str) -> DataFrame:
        return materialize_to_parquet(
            skew_join(seeds, hot_seeds, ["seed"], salt_cols, how, hot_seed_count)
        )

    rare_seeds = _rename_as_item_columns(
        filter_by_hot_seeds(item_seeds, "left_anti") if hot_seed_count else item_seeds
    )
    overlaps = _verify_hits(
        skew_join(
            candidate_seeds, rare_seeds, ["seed"], salt_cols, side_rows=item_rows
        ),
        rule,
    )
    overlap_dfs = [overlaps.withColumn("places", lit(1).cast("bigint"))]
    if hot_seed_count:
        candidate_seeds = filter_by_hot_seeds(candidate_seeds, "left_semi")
        item_seeds = filter_by_hot_seeds(item_seeds, "left_semi")
        alignments = materialize_to_parquet(
            union_all(
                [
                    *overlap_dfs,
                    _representative_alignments(candidate_seeds, item_seeds, rule),
                ]
            )
        )
        overlap_dfs = [
            alignments,
            _verify_hits(
                _hits_for_alignments(
                    alignments, candidate_seeds, item_seeds, item_rows
                ),
                rule,
            ),
        ]
    agg_exprs = [
        "min(first_word) AS first_word",
        "max(last_word) AS last_word",
        "max(places) AS places",
    ]
    by_alignment = union_all(overlap_dfs).groupBy(
        col("owner").alias("document"), "item_id", "alignment"
    )
    return by_alignment.agg(*map(expr, agg_exprs)).drop("alignment")


def short_item_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each `document` that contains a short item word for word, with its `short_matches` count.

    `short_item_id` is the longest matching item, with ties broken by smallest id. `is_copy` is true if the document
    consists solely of that item. One hash is computed per distinct short item length, so the documents are not scanned
    if there are no short items.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn(
        "length", regexp_count(lower(sanitize_text()), lit(_WORD_PATTERN))
    )
    items = items.filter(col("length").between(1, rule.min_words - 1))
    items, lengths, item_count = checkpoint_with_metrics(
        items, "sort_array(collect_set(length))", "count(*)"
    )
    masks = ["1" * length for length in lengths]
    covers_full_text = get(lit(lengths).cast("array<int>"), "mask") == col("n_words")
    item_seeds = _generate_seeds(items, col("item_id"), rule, 0, masks).filter(
        covers_full_text & (col("step") == 0)
    )
    item_seeds = item_seeds.groupBy("seed").agg(
        count("*").alias("items"), F.min("owner").alias("item_id")
    )
    doc_seeds = _generate_seeds(
        docs if item_count else docs.limit(0), document_key(), rule, 1, masks
    )
    doc_seeds = doc_seeds.select(
        "seed", "owner", "mask", covers_full_text.alias("is_copy")
    )
    return (
        skew_join(doc_seeds, item_seeds, ["seed"], ["owner"], side_rows=item_count)
        .groupBy(col("owner").alias("document"))
        .agg(
            expr("sum(items) AS short_matches"),
            expr("min(struct(-mask, item_id)).item_id AS short_item_id"),
            expr("bool_or(is_copy) AS is_copy"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_overlaps` and the longest overlap for each row.

    The longest overlap is described by `item_id`, `first_word` and `overlap_words`, with ties broken by smallest item
    id, then earliest position. Short items are reported in `n_short_matches` and `short_item_id` for the caller to
    evaluate, and set `contaminated` only if they match the entire document. When `benchmark_overlaps` merges items,
    `contaminated` remains exact, the longest overlap is chosen from the representative items, and the count is a lower
    bound because merged sets may intersect.

    Null and empty texts on either side never match. Duplicate documents each get a result, duplicate items are counted
    once, null ids are preserved, and other columns are ignored.
    """
    longest_overlap = expr(
        "min(struct(first_word - last_word - 1 AS shortness, item_id, first_word)) AS longest"
    )
    overlap_count = expr("greatest(count(*), max(places)) AS places")
    overlap_stats = (
        benchmark_overlaps(docs, benchmark, rule)
        .groupBy("document")
        .agg(overlap_count, longest_overlap)
    )
    return (
        docs.select(document_key().alias("document"))
        .join(overlap_stats, "document", "left")
        .join(short_item_matches(docs, benchmark, rule), "document", "left")
        .selectExpr(
            "document.doc_id",
            "places IS NOT NULL OR is_copy IS TRUE AS contaminated",
            "coalesce(places, 0) AS n_overlaps",
            "longest.item_id",
            "longest.first_word",
            "coalesce(-longest.shortness, 0) AS overlap_words",
            "coalesce(short_matches, 0) AS n_short_matches",
            "short_item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would mark as contaminated, preserving all columns."""
    short_item_copies = (
        short_item_matches(docs, benchmark, rule).filter("is_copy").select("document")
    )
    overlapping_docs = benchmark_overlaps(docs, benchmark, rule).select("document")
    return match_documents(
        docs, overlapping_docs.union(short_item_copies).distinct(), "left_anti"
    )
