"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tankledger.operators.joins import broadcast_if_small, prepare_lookup, spread
from tankledger.sources.scratch import checkpoint_with_metrics

Batches = Iterator[pa.RecordBatch]

# Target chunk size for splitting large Arrow batches, since intermediate arrays use a multiple of the input's memory.
_CHUNK_BYTES = 2 << 20
# Aggregated duplicates are re-expanded in runs of this many rows, distributed across tasks.
_RUN_COPIES = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Build a key that distinguishes documents even if `doc_id` is null or duplicated.

    Rows with the same id and text share a key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _split_batch(batch: pa.RecordBatch) -> Batches:
    """Split a batch into ordered chunks of at most `2 * _CHUNK_BYTES`. A single oversized row is yielded intact."""
    if len(batch) < 2 or batch.nbytes <= 2 * _CHUNK_BYTES:
        yield batch
        return
    for row_indices in np.array_split(
        np.arange(len(batch)), min(batch.nbytes // _CHUNK_BYTES, len(batch))
    ):
        yield from _split_batch(batch.take(row_indices))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, splitting large batches into chunks first."""

    def process_partition(batches: Batches) -> Batches:
        return func(chunk for batch in batches for chunk in _split_batch(batch))

    return df.mapInArrow(process_partition, schema)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that processes large batches in chunks."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), list(map(str, range(len(columns)))))
        return pa.concat_arrays(
            [func(*chunk.columns).cast(arrow_type) for chunk in _split_batch(batch)]
        )

    return arrow_udf(process_batch, return_type)


def match_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `docs` with a `left_semi` or `left_anti` join against a single-column DataFrame of document keys."""
    key_col = f"key_{uuid.uuid4().hex}"
    return docs.join(
        prepare_lookup(keys.toDF(key_col)), document_key() == col(key_col), how
    )


def salt_duplicate_rows(
    df: DataFrame, weights: DataFrame, max_weight: int
) -> tuple[DataFrame, int]:
    """Salt the `draw` hash of heavily duplicated rows to avoid partition skew. Return the rows and their total weight.

    `weights` holds each row's `draw` and `weight`. Rows that share a `draw` are rehashed if their combined weight
    exceeds `max_weight`. Identical rows cannot be distinguished deterministically across task retries, so they are
    aggregated into counts before the shuffle, then re-expanded with a copy index as the salt. If no group needs
    salting, `df` is returned unchanged.
    """
    group_stats = weights.groupBy("draw").agg(
        expr("count(*) AS copies"), expr("sum(weight) AS weight")
    )
    hot_keys = group_stats.groupBy(
        expr(f"if(copies > 1 AND weight > {max_weight}, draw, NULL)")
    ).agg(F.sum("weight"))
    hot_keys, hot_key_count, total_weight = checkpoint_with_metrics(
        hot_keys.toDF("draw", "weight"), "count(draw)", "coalesce(sum(weight), 0)"
    )
    if not hot_key_count:
        return df, total_weight
    hot_keys = broadcast_if_small(hot_keys.select("draw"), hot_key_count)
    duplicate_counts = (
        df.join(hot_keys, "draw", "left_semi")
        .groupBy(df.columns)
        .agg(expr("count(*) AS copies"))
    )
    runs = spread(
        duplicate_counts.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_RUN_COPIES})) AS run"
        ),
        "draw",
        "run",
    )
    salted = (
        runs.withColumn("draw", xxhash64(to_json(struct(df.columns))))
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_RUN_COPIES}, copies) - 1)) AS copy",
        )
        .withColumn("draw", xxhash64("draw", "copy"))
    )
    return (
        df.join(hot_keys, "draw", "left_anti")
        .select(df.columns)
        .union(salted.select(df.columns)),
        total_weight,
    )


def with_preceding_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    group_cols: list[str],
    section: Column,
    order_cols: list[str],
) -> DataFrame:
    """Add a running sum or maximum of `value_col` over preceding rows, for groups that may be too large for one task.

    `section` splits each group into ranges and must be non-decreasing in the sort order. The result has two columns,
    each null if it covers no rows: `in_section` for preceding rows in the same section, and `before_section` for all
    earlier sections. Each window partition holds either a single section or one row per section.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumn("section", section)
    group_window = (
        Window.partitionBy(*group_cols).orderBy("section").rowsBetween(*preceding_frame)
    )
    section_window = (
        Window.partitionBy(*group_cols, "section")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    section_totals = df.groupBy(*group_cols, "section").agg(
        agg_func(value_col).alias("total")
    )
    preceding_totals = section_totals.select(
        *group_cols,
        "section",
        agg_func("total").over(group_window).alias("before_section"),
    )
    df = df.withColumn("in_section", agg_func(value_col).over(section_window))
    return df.join(preceding_totals, [*group_cols, "section"]).drop("section")
