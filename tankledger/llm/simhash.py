"""Group near duplicates by SimHash fingerprint (Charikar, 2002), finding all close pairs with a binary trie self-join.

The trie of a large corpus does not fit in one task, so it is partitioned into subtries. Given `d + 1` disjoint sets of
bits, two fingerprints within Hamming distance `d` match on at least one. With that set as the trie's top levels they
share a subtrie, so each subtrie can be self-joined independently. Oversized subtries are split again the same way.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tankledger.llm import arrays, trie
from tankledger.llm.frames import (
    batch_udf,
    document_key,
    match_documents,
    sanitize_text,
)
from tankledger.operators.graph import connected_components
from tankledger.operators.joins import skew_join, spread, union_all
from tankledger.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _refine_prefix_masks(top_bits: int, max_distance: int) -> list[int]:
    """Return signed masks that each extend `top_bits` with one of `max_distance + 1` even splits of the other bits."""
    free_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not top_bits >> bit & 1
    ]
    return [
        top_bits | sum(free_bits[part :: max_distance + 1])
        for part in range(max_distance + 1)
    ]


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and subtrie (`top_bits`, `prefix`) containing it, and the total row count."""
    df, masks, completed, n_rows = (
        fingerprints.withColumn("top_bits", lit(0).cast("bigint")),
        [0],
        [],
        0,
    )
    key_cols = ["top_bits", "prefix"]
    while masks:
        map_entries = [
            f"{mask}L, array({', '.join(f'{child}L' for child in _refine_prefix_masks(mask, max_distance))})"
            for mask in masks
        ]
        df = df.selectExpr(
            "fingerprint",
            f"explode(map({', '.join(map_entries)})[top_bits]) AS top_bits",
        )
        df = df.withColumn("prefix", expr("fingerprint & top_bits"))
        # A subtrie with more than 2 ** max_distance keys has enough free bits to give each split at least one.
        sizes = (
            df.groupBy(*key_cols)
            .count()
            .withColumn("large", col("count") > max(keys_per_task, 2**max_distance))
        )
        mask_counts = sizes.groupBy("top_bits", "large").sum("count").collect()
        masks = [top_bits for top_bits, is_large, _ in mask_counts if is_large]
        n_rows += sum(count for _, is_large, count in mask_counts if not is_large)
        if masks:
            df = materialize_to_parquet(
                skew_join(
                    df,
                    sizes.filter("large").drop("count"),
                    key_cols,
                    ["fingerprint"],
                    "left",
                )
            )
            completed.append(df.filter("large IS NULL").drop("large"))
            df = df.filter("large")
    return union_all([*completed, df]), n_rows


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, keys_per_task: int = 200_000
) -> DataFrame:
    """Return edges (`src`, `dst`) connecting exactly the distinct `fingerprint`s linked transitively by close pairs.

    Each task processes about `keys_per_task` keys at a time and emits a spanning forest, so it outputs fewer edges
    than keys regardless of how many pairs are within `max_distance`.
    """

    def self_join(shard: pa.Table) -> pa.Table:
        top_bits, prefix, signed_keys = (
            shard[name].to_numpy() for name in ("top_bits", "prefix", "fingerprint")
        )
        order = np.lexsort([signed_keys.view(np.uint64), prefix, top_bits])
        signed_keys, keys = signed_keys[order], signed_keys[order].view(np.uint64)
        tries = trie.build_tries(
            keys, arrays.run_bounds(top_bits[order], prefix[order])
        )
        roots = signed_keys[
            trie.find_component_roots(
                len(keys), trie.find_hamming_pairs(keys, tries, max_distance)
            )
        ]
        return pa.table(
            dict(src=signed_keys[roots != signed_keys], dst=roots[roots != signed_keys])
        )

    df, n_rows = _partition_into_subtries(
        fingerprints.select("fingerprint"), max_distance, keys_per_task
    )
    n_shards = max(
        n_rows // keys_per_task,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    df = df.withColumn("shard", pmod(xxhash64("top_bits", "prefix"), lit(n_shards)))
    return (
        spread(df, "shard")
        .groupBy("shard")
        .applyInArrow(self_join, "src bigint, dst bigint")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, keys_per_task: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint`, and its group's canonical key `first` (null for singletons)."""
    fingerprint = batch_udf(partial(_fingerprints, shingle_words), "bigint")(
        sanitize_text()
    )
    df = materialize_to_parquet(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )
    edges = materialize_to_parquet(
        link_fingerprints(
            df.select("fingerprint").distinct(), max_distance, keys_per_task
        )
    )
    components = connected_components(
        edges.selectExpr("explode(array(src, dst)) AS node").distinct(), edges
    )
    df = skew_join(
        df,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["document"],
        "left",
    )
    df = df.withColumn("component", coalesce("component", "fingerprint"))
    canonical_key = expr(
        "min_by(document, struct(document.doc_id IS NULL, document)) AS first"
    )
    duplicate_groups = (
        df.groupBy("component")
        .agg(canonical_key, expr("count(*) AS members"))
        .filter("members > 1")
    )
    return skew_join(df, duplicate_groups, ["component"], ["document"], "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_task: int = 200_000,
) -> DataFrame:
    """Return each row's `doc_id`, signed 64-bit `fingerprint`, `component_id` and `component_size` in rows.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in over half of
    the XXH64 hashes of the text's shingles; a text shorter than `shingle_words` is one shingle. Fingerprints within
    Hamming distance `max_distance` are linked, and each connected component's id is its smallest `doc_id`.

    Null texts and texts with no words have fingerprint 0, so they form one group. A component's id is null only if all
    its ids are null. Duplicate rows each get a result, and other columns are ignored. `keys_per_task` does not affect
    the output.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, keys_per_task
    ).selectExpr(
        "document.doc_id",
        "fingerprint",
        "coalesce(first, document).doc_id AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_task: int = 200_000,
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` component, keeping the smallest id and all columns.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    duplicates = _assign_duplicate_groups(
        docs, shingle_words, max_distance, keys_per_task
    ).filter("first IS NOT NULL")
    keys = duplicates.groupBy("document", expr("document = first AS stays")).count()
    keys, n_tied_keys = checkpoint_with_metrics(
        keys.filter("NOT stays OR count > 1"), "count_if(stays)"
    )
    unique_docs = match_documents(docs, keys.select("document"), "left_anti")
    if not n_tied_keys:
        return unique_docs
    # Rows that share a canonical key cannot be distinguished by key, so only these need a full-row comparison.
    tied_rows = match_documents(
        docs, keys.filter("stays").select("document"), "left_semi"
    )
    tied_rows = tied_rows.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    rank = row_number().over(
        Window.partitionBy("document").orderBy(xxhash64(to_json("row")))
    )
    return unique_docs.union(
        tied_rows.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
