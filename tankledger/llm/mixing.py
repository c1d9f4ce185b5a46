"""Mix sources with temperature sampling: weight each by a power of its token share and sample up to a token budget.

An exponent of 1 keeps the natural proportions, and 0 weights all sources equally. Each source's documents are hashed
into blocks. Every epoch visits the blocks in a new random order until the source's quota is filled. As a result,
sample counts within a source differ by at most one, and no task processes more than one block of its documents.
"""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tankledger.llm.frames import (
    sanitize_text,
    salt_duplicate_rows,
    with_preceding_aggregate,
)
from tankledger.operators.joins import skew_join
from tankledger.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)


class Temperature(NamedTuple):
    """Temperature sampling parameters. A source with `n` tokens has weight `n ** exponent / scale`."""

    exponent: float
    scale: float
    entropy: float
    most_epochs: float


def _bisect(
    predicate: Callable[[float], bool], preferred: float, fallback: float
) -> float:
    """Return the value closest to `preferred` that satisfies a monotone predicate, or `fallback` if none between do."""
    if predicate(preferred):
        return preferred
    for _ in range(50):
        mid = (preferred + fallback) / 2
        preferred, fallback = (preferred, mid) if predicate(mid) else (mid, fallback)
    return fallback


def choose_temperature(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> Temperature:
    """Choose the exponent closest to 1 whose weights reach `target_entropy` (in bits), subject to `max_epochs`.

    `source_counts[i]` is the number of sources with `sizes[i]` tokens. The default target is three quarters of the way
    from the natural entropy to the uniform entropy. Raises ValueError if no weights can fill the budget within
    `max_epochs`, and logs a warning if the target is not reached.
    """

    def evaluate(exponent: float) -> Temperature:
        scale = float(source_counts @ sizes**exponent)
        weights = sizes**exponent / scale
        entropy = -float(source_counts @ (weights * np.log2(weights)))
        return Temperature(
            exponent, scale, entropy, float((budget * weights / sizes).max())
        )

    if budget > max_epochs * (source_counts @ sizes):
        raise ValueError(
            f"A budget of {budget} tokens takes more than {max_epochs} epochs of the whole corpus."
        )
    if target_entropy is None:
        target_entropy = (
            evaluate(1.0).entropy + 3 * math.log2(source_counts.sum())
        ) / 4
    target_exponent = _bisect(
        lambda exponent: evaluate(exponent).entropy >= target_entropy - 1e-12, 1.0, 0.0
    )
    chosen = evaluate(
        _bisect(
            lambda exponent: evaluate(exponent).most_epochs <= max_epochs,
            target_exponent,
            1.0,
        )
    )
    if chosen.entropy < target_entropy - 1e-9:
        log.warning(
            "the mixture reaches %.3f of the %.3f bits of entropy aimed for",
            chosen.entropy,
            target_entropy,
        )
    return chosen


def _block_schedule(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota, with its starting token offset as `used`."""
    epochs_df = blocks_df.filter("quota > 0").selectExpr(
        "*", "explode(sequence(0, int((quota - 1) DIV size))) AS epoch"
    )
    epochs_df = epochs_df.withColumn(
        "turn", xxhash64(lit(seed), "pool", "epoch", "block")
    )
    epochs_df = with_preceding_aggregate(
        epochs_df,
        F.sum,
        "tokens",
        ["pool", "epoch"],
        shiftright("turn", 52),
        ["turn", "block"],
    )
    offset_sql = "epoch * size + coalesce(before_section, 0) + coalesce(in_section, 0)"
    return epochs_df.filter(f"{offset_sql} < quota").selectExpr(
        "pool", "block", "epoch", f"{offset_sql} AS used"
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 65_536,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return a row each time a document is sampled, adding `n_tokens`, `source_weight`, `epoch` and `position`.

    `position` goes from 0 to 1 across each `source`'s quota, so sorting by it gives every contiguous range the target
    mix. `tokens` is each row's token count and defaults to its word count. `budget` defaults to the corpus size; see
    `choose_temperature` for the weights. Documents are never split, so a source falls short of its quota by less than
    one document and never exceeds it. The result is deterministic for a given `seed`, regardless of partitioning.

    Rows with no tokens, such as null texts, are dropped. Null sources are treated as a single source. Duplicate rows
    and null IDs are sampled like any other row. Input columns named like one of the four added columns are replaced.
    """
    token_count = (
        regexp_count(sanitize_text(), lit(r"\S+")) if tokens is None else tokens
    )
    full_df = docs.select(
        struct("source").alias("pool"),
        greatest(token_count.cast("bigint"), lit(0)).alias("tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        *(
            col(f"`{name.replace('`', '``')}`").alias(f"given_{i}")
            for i, name in enumerate(docs.columns)
        ),
    )
    narrow_df = materialize_to_parquet(full_df.select("pool", "tokens", "draw"))
    salted_df, _ = salt_duplicate_rows(
        full_df, narrow_df.selectExpr("draw", "tokens + 1 AS weight"), block_tokens
    )
    if salted_df is not full_df:
        full_df = salted_df
        narrow_df = materialize_to_parquet(salted_df.select(narrow_df.columns))
    narrow_df = narrow_df.filter("tokens > 0")
    source_sizes_df = narrow_df.groupBy("pool").agg(F.sum("tokens").alias("size"))
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct sizes, regardless of the source count.
    size_histogram = sorted(source_sizes_df.groupBy("size").count().collect())
    if budget is None or not size_histogram:
        budget = sum(size * count for size, count in size_histogram)
    sizes, source_counts = np.array(size_histogram or [(1, 1)], np.float64).T
    exponent, scale, *_ = choose_temperature(
        sizes, source_counts, budget, target_entropy, max_epochs
    )
    weight = F.pow("size", lit(exponent)) / scale
    quota = floor(weight * (budget * (1 + 1e-14)))
    quotas_df = source_sizes_df.select(
        "pool", "size", weight.alias("source_weight"), quota.alias("quota")
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            df, quotas_df, ["pool"], ["draw"], side_rows=int(source_counts.sum())
        )
        return joined_df.withColumn(
            "block", pmod("draw", ceil(col("size") / block_tokens))
        )

    blocks_df = (
        assign_blocks(narrow_df)
        .groupBy("pool", "block", "size", "quota")
        .agg(F.sum("tokens").alias("tokens"))
    )
    block_window = (
        Window.partitionBy("pool", "block")
        .orderBy("draw", "tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_df = (
        assign_blocks(full_df)
        .withColumn("end", when(col("tokens") > 0, F.sum("tokens").over(block_window)))
        .join(_block_schedule(blocks_df, seed), ["pool", "block"])
        .filter("used + end <= quota")
    )
    added_cols = dict(
        n_tokens="tokens",
        source_weight="source_weight",
        epoch="epoch",
        position="(used + end - tokens / 2) / quota",
    )
    input_cols = [
        col(f"given_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return sampled_df.select(
        *input_cols, *(expr(sql).alias(name) for name, sql in added_cols.items())
    )
