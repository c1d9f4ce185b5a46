"""Set similarity between tanks' player bases and between players' garages (their sets of tanks)."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, expr, size

from tankledger.operators.joins import prepare_lookup, spread
from tankledger.operators.ranking import top_rows_per_group
from tankledger.schemas import PLAYER_KEY
from tankledger.sources.scratch import checkpoint, checkpoint_with_metrics

# Limit the size of the matrices each task holds in memory, regardless of tank ID cardinality.
GARAGES_PER_PRODUCT = 2_048
TANKS_PER_RESULT = 1_024
# Skewed groups are salted into tiles of about this many rows on each side of the join.
TILE_ROWS = 1_000
FINGERPRINT_WORDS = 2
# Above this many distinct garages, the LSH band width grows by one hash each time the count triples.
NARROW_BAND_GARAGES = 1_000


def build_garages(history: DataFrame) -> DataFrame:
    """Collect each player's `tanks` into a sorted array. Its length is bounded by the number of tanks in the game."""
    return history.groupBy(PLAYER_KEY).agg(
        expr("sort_array(collect_set(tank_id)) AS tanks")
    )


def compute_co_occurrence(garages: DataFrame) -> DataFrame:
    """Count `shared_players` for each co-occurring pair of tanks. A tank paired with itself gives its player count.

    Each task computes `X.T @ X` for its slice of the player-by-tank matrix and emits only the partial sums, which
    avoids exploding each garage into tank pairs.
    """

    def split_batch(batch):
        tanks = batch["tanks"].flatten().to_numpy()
        midpoint = batch.num_rows // 2
        if midpoint and (
            batch.num_rows > GARAGES_PER_PRODUCT
            or len(np.unique(tanks)) > TANKS_PER_RESULT
        ):
            yield from split_batch(batch.slice(0, midpoint))
            yield from split_batch(batch.slice(midpoint))
        else:
            yield batch["tanks"].value_lengths().to_numpy(), tanks

    def to_record_batch(ids, totals):
        row_idx, col_idx = np.nonzero(totals)
        counts = totals[row_idx, col_idx]
        return pa.record_batch(
            {
                "tank_id": ids[row_idx],
                "other_tank_id": ids[col_idx],
                "shared_players": counts,
            }
        )

    def count_tank_pairs(batches):
        ids = np.empty(0, np.int64)
        totals = np.empty((0, 0), np.int64)
        for garage_sizes, tanks in itertools.chain.from_iterable(
            map(split_batch, batches)
        ):
            if len(ids) > TANKS_PER_RESULT:
                yield to_record_batch(ids, totals)
                ids, totals = ids[:0], totals[:0, :0]
            previous_ids, ids = ids, np.union1d(ids, tanks)
            matrix = np.zeros((len(garage_sizes), len(ids)), np.float32)
            matrix[
                np.repeat(np.arange(len(garage_sizes)), garage_sizes),
                np.searchsorted(ids, tanks),
            ] = 1
            previous_idx = np.searchsorted(ids, previous_ids)
            product = (matrix.T @ matrix).astype(np.int64)
            product[np.ix_(previous_idx, previous_idx)] += totals
            totals = product
        yield to_record_batch(ids, totals)

    return (
        garages.select("tanks")
        .mapInArrow(
            count_tank_pairs,
            "tank_id bigint, other_tank_id bigint, shared_players bigint",
        )
        .groupBy("tank_id", "other_tank_id")
        .agg(expr("sum(shared_players) AS shared_players"))
    )


def tank_co_play(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most similar tanks for each tank, ranked by the Jaccard index of their player sets."""
    co_occurrence = checkpoint(compute_co_occurrence(build_garages(history)))
    player_counts = prepare_lookup(
        co_occurrence.filter("tank_id = other_tank_id").select(
            "tank_id", "shared_players"
        )
    )
    similarities = (
        co_occurrence.filter("tank_id != other_tank_id")
        .join(player_counts.toDF("tank_id", "players"), "tank_id")
        .join(player_counts.toDF("other_tank_id", "other_players"), "other_tank_id")
        .withColumn(
            "jaccard",
            expr("shared_players / (players + other_players - shared_players)"),
        )
    )
    top_matches = top_rows_per_group(
        similarities, "tank_id", [desc("jaccard"), col("other_tank_id")], count
    )
    return top_matches.select(
        "tank_id", "position", "other_tank_id", "shared_players", "jaccard"
    )


def find_similar_players(
    history: DataFrame,
    min_tanks: int = 10,
    threshold: float = 0.7,
    recall: float = 0.995,
) -> DataFrame:
    """Find pairs of players whose garages have a Jaccard index of at least `threshold`, with the lower ID first.

    Identical garages are deduplicated first and always match. Distinct garages are compared only if they share a
    MinHash LSH bucket. A pair at the threshold does so with probability `recall`, and a more similar pair almost
    always does. Every reported Jaccard index is exact.
    """
    player_garages = checkpoint(
        build_garages(history).filter(f"size(tanks) >= {min_tanks}")
    )
    garages = player_garages.groupBy("tanks").agg(
        expr("min(player_id) AS garage"), expr("count(*) AS owners")
    )
    garages, garage_count = checkpoint_with_metrics(garages, "count(*)")
    self_pairs = garages.filter("owners > 1").selectExpr(
        "garage", "garage AS other_garage"
    )
    matches = (
        _minhash_candidates(
            garages, threshold, minhash_buckets(threshold, recall, garage_count)
        )
        .unionByName(self_pairs)
        .join(garages, "garage")
        .join(_add_other_prefix(garages), "other_garage")
        .withColumn(
            "shared_tanks", expr("bigint(size(array_intersect(tanks, other_tanks)))")
        )
        .withColumn(
            "jaccard",
            expr("shared_tanks / (size(tanks) + size(other_tanks) - shared_tanks)"),
        )
        .filter(col("jaccard") >= threshold)
    )
    # Matches grow quadratically with a garage's owner count, so salt the joins by tile to distribute the output.
    tiled_owners = (
        player_garages.join(garages, "tanks")
        .withColumn("tile", _assign_tile("player_id", "owners"))
        .select("garage", "tile", "player_id")
    )
    return (
        matches.withColumn("tile", _explode_tiles("owners"))
        .withColumn("other_tile", _explode_tiles("other_owners"))
        .transform(spread, "garage", "tile")
        .join(tiled_owners, ["garage", "tile"])
        .transform(spread, "other_garage", "other_tile")
        .join(_add_other_prefix(tiled_owners), ["other_garage", "other_tile"])
        .filter("garage != other_garage OR player_id < other_player_id")
        .withColumn("ids", expr("sort_array(array(player_id, other_player_id))"))
        .selectExpr(
            "ids[0] AS player_id",
            "ids[1] AS other_player_id",
            "shared_tanks",
            "jaccard",
        )
    )


def minhash_buckets(threshold: float, recall: float, garage_count: int) -> Column:
    """Hash `tanks` into one LSH bucket per band. Two garages collide in a band with probability `jaccard ** width`.

    Each extra hash eliminates at least two thirds of the collisions between unrelated garages (Jaccard index below
    1/3). Widening the bands as the garage count grows therefore keeps false positives per garage and band stable,
    while additional bands preserve recall.
    """
    # Start with the widest band in which a pair at the threshold still collides with probability at least 0.1.
    width = max([width for width in range(1, 9) if threshold**width >= 0.1], default=1)
    width += round(math.log(max(garage_count / NARROW_BAND_GARAGES, 1), 3))
    num_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - min(threshold**width, recall))
    )
    minhashes = f"transform(sequence(1, {width}), slot -> array_min(transform(tanks, tank -> xxhash64(tank, band, slot))))"
    return expr(f"transform(sequence(1, {num_bands}), band -> xxhash64({minhashes}))")


def _fingerprint() -> list[Column]:
    """Build a garage's XOR fingerprint as 64-bit word columns, where each tank flips one bit."""
    flip_bit_sql = f"if(pmod(hash(tank), {FINGERPRINT_WORDS}) = {{0}}, bits ^ shiftleft(1L, hash(tank, 1)), bits)"
    word_template = (
        f"aggregate(tanks, 0L, (bits, tank) -> {flip_bit_sql}) AS word_{{0}}"
    )
    return [expr(word_template.format(index)) for index in range(FINGERPRINT_WORDS)]


def _minhash_candidates(
    garages: DataFrame, threshold: float, buckets: Column
) -> DataFrame:
    """Return pairs of distinct garages that share a bucket and could reach `threshold`.

    Skewed buckets are salted by tile. The size difference and the Hamming distance between fingerprints are both
    lower bounds on the number of differing tanks. The join uses them to prune false positives, such as collisions
    caused by a few very common tanks, without dropping true matches.
    """
    hamming_distance = " + ".join(
        f"bit_count(word_{n} ^ other_word_{n})" for n in range(FINGERPRINT_WORDS)
    )
    min_difference = f"greatest(abs(size - other_size), {hamming_distance})"
    max_jaccard = f"(size + other_size - {min_difference}) / (size + other_size + {min_difference})"
    fingerprints = spread(garages, "garage").select(
        "garage", "tanks", size("tanks").alias("size"), *_fingerprint()
    )
    bucket_members = checkpoint(
        fingerprints.withColumn("bucket", explode(buckets)).drop("tanks")
    )
    bucket_sizes = (
        bucket_members.groupBy("bucket")
        .agg(expr("count(*) AS crowd"))
        .filter("crowd > 1")
    )
    tiled_members = (
        bucket_members.join(prepare_lookup(bucket_sizes), "bucket")
        .withColumn("tile", _assign_tile("garage", "crowd"))
        .withColumn("facing", _explode_tiles("crowd"))
    )
    join_condition = expr(
        "bucket = other_bucket AND tile = other_facing AND facing = other_tile"
    )
    return (
        spread(tiled_members, "bucket", "tile", "facing")
        .join(_add_other_prefix(tiled_members).hint("merge"), join_condition)
        .filter(f"garage < other_garage AND {max_jaccard} >= {threshold}D")
        .select("garage", "other_garage")
        .distinct()
    )


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


def _assign_tile(id_col: str, group_size_col: str) -> Column:
    return expr(f"pmod(xxhash64({id_col}), ceil({group_size_col} / {TILE_ROWS}))")


def _explode_tiles(group_size_col: str) -> Column:
    return expr(f"explode(sequence(0, ceil({group_size_col} / {TILE_ROWS}) - 1))")
