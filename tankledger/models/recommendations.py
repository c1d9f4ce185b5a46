"""Which tanks each player is likely to take up next.

The model is naive Bayes. A tank's score adds, on a log scale, how often players took it up lately, and how much more
often than by chance it shares a garage with each of the tanks that the player already owns.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tankledger.functions.days import SECONDS_PER_DAY
from tankledger.functions.metrics import sum_columns_or_zero
from tankledger.operators.joins import union_all
from tankledger.operators.ranking import top_rows_per_group
from tankledger.operators.similarity import compute_co_occurrence
from tankledger.schemas import PLAYER_TANK_KEY, PLAYER_KEY
from tankledger.sources.scratch import checkpoint

RECENT_DAYS = 30
# Recent uptake is blended with overall ownership as if that were this many more cases.
UPTAKE_PRIOR = 400
# Added to both the seen and the expected number of shared garages, so that a few chance meetings mean little.
CO_OCCURRENCE_PRIOR = 10
# Candidates are scored in blocks whose affinities to all tanks take at most this many cells (64 MB).
BLOCK_CELLS = 8_000_000


@dataclass(frozen=True)
class TankModel:
    """For each of the sorted `tank_ids` a `base` score, and its `meetings` with other tanks in a garage.

    `shared` has those meetings by (`tank_id`, `other_tank_id`), and stays on the cluster.
    """

    tank_ids: np.ndarray
    owners: np.ndarray
    base: np.ndarray
    meetings: np.ndarray
    shared: DataFrame

    def by_popularity(self) -> "TankModel":
        """The yardstick: the most-owned tanks, whoever asks."""
        return replace(
            self,
            base=self.owners,
            meetings=np.zeros_like(self.meetings),
            shared=self.shared.limit(0),
        )

    def affinity(self, block: slice) -> np.ndarray:
        """What owning each tank (a row) adds to the score of each candidate of the block (a column)."""
        candidates = self.tank_ids[block]
        in_block = self.shared.filter(
            col("other_tank_id").between(int(candidates[0]), int(candidates[-1]))
        )
        rows, columns, players = (
            column.to_numpy() for column in in_block.toArrow().columns
        )
        together = np.zeros((len(self.tank_ids), len(candidates)))
        together[
            np.searchsorted(self.tank_ids, rows), np.searchsorted(candidates, columns)
        ] = players
        by_chance = np.outer(self.meetings, self.meetings[block]) / max(
            self.meetings.sum(), 1
        )
        return np.log(
            (together + CO_OCCURRENCE_PRIOR) / (by_chance + CO_OCCURRENCE_PRIOR)
        )


def split_garages(history: DataFrame, tanks: DataFrame, split: int) -> DataFrame:
    """Per player who owned a catalogue tank at `split`: those `tanks`, the `recent` ones, and those that came `later`.

    A player's first sighting shows a whole garage at once, so those tanks do not count as recently taken up.
    """
    recent = f"since < {split} AND since >= {split - RECENT_DAYS * SECONDS_PER_DAY} AND since > player_since"
    return checkpoint(
        history.join(tanks, "tank_id", "left_semi")
        .repartition("player_id")
        .groupBy(PLAYER_TANK_KEY)
        .agg(expr("min(collected_date) AS since"))
        .withColumn("player_since", expr("min(since) OVER (PARTITION BY player_id)"))
        .groupBy(PLAYER_KEY)
        .agg(
            expr(f"collect_list(if(since < {split}, tank_id, NULL)) AS tanks"),
            expr(f"collect_list(if({recent}, tank_id, NULL)) AS recent"),
            expr(f"collect_list(if(since >= {split}, tank_id, NULL)) AS later"),
        )
        .filter("size(tanks) > 0")
    )


def fit_tank_model(garages: DataFrame, tanks: DataFrame) -> TankModel:
    """Count ownership, uptake and shared garages on the cluster, and turn the catalogue-sized counts into scores."""
    counts = (
        garages.selectExpr(
            "explode(tanks) AS tank_id", "recent", "size(tanks) - 1 AS companions"
        )
        .groupBy("tank_id")
        .agg(
            F.count("*"),
            expr("count_if(array_contains(recent, tank_id))"),
            F.sum("companions"),
        )
    )
    catalogue = (
        tanks.select("tank_id")
        .join(counts, "tank_id", "left")
        .fillna(0)
        .toArrow()
        .sort_by("tank_id")
    )
    tank_ids, owners, takers, meetings = (
        column.to_numpy() for column in catalogue.columns
    )
    base = np.log(takers + UPTAKE_PRIOR * (owners + 1) / (owners + 1).sum())
    shared = checkpoint(
        compute_co_occurrence(garages).filter("tank_id != other_tank_id")
    )
    return TankModel(
        tank_ids, owners.astype(float), base, meetings.astype(float), shared
    )


def _select_top_tanks_in_block(
    garages: DataFrame, model: TankModel, block: slice, count: int
) -> DataFrame:
    """Each player's `count` best unowned tanks among the block's candidates, with their `score`."""
    shared = garages.sparkSession.sparkContext.broadcast(
        (model.tank_ids, model.base[block], model.affinity(block))
    )
    chunk_rows = max(BLOCK_CELLS // 16 // len(model.tank_ids), 1)

    def choose(batches):
        tank_ids, base, affinity = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                players = np.arange(chunk.num_rows)
                sizes = chunk["tanks"].value_lengths().to_numpy()
                owned = np.zeros((chunk.num_rows, len(tank_ids)))
                owned[
                    np.repeat(players, sizes),
                    np.searchsorted(tank_ids, chunk["tanks"].flatten().to_numpy()),
                ] = 1
                scores = np.round(base + owned @ affinity, 9)
                scores[owned[:, block] > 0] = -np.inf
                for _ in range(count):
                    best = scores.argmax(axis=1)
                    score, scores[players, best] = scores[players, best], -np.inf
                    columns = [
                        chunk["player_id"],
                        tank_ids[block][best],
                        score,
                        chunk["later"],
                    ]
                    rows = pa.record_batch(
                        columns, ["player_id", "tank_id", "score", "later"]
                    )
                    yield rows.filter(np.isfinite(score))

    schema = "player_id bigint, tank_id bigint, score double, later array<bigint>"
    best = garages.select("player_id", "tanks", "later").mapInArrow(choose, schema)
    best = checkpoint(
        best.withColumn("hit", expr("array_contains(later, tank_id)")).drop("later")
    )
    shared.unpersist()
    return best


def recommend(
    garages: DataFrame, model: TankModel, count: int = 5, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Each player's `count` best unowned tanks with `position` and `score`; ties go to the smallest id.

    Every owned tank counts for every candidate, whatever the size of the blocks. `hit` tells whether the player took
    the tank up later, which plays no part in the choice.
    """
    width = max(block_cells // max(len(model.tank_ids), 1), 1)
    blocks = [
        slice(start, start + width) for start in range(0, len(model.tank_ids), width)
    ]
    nothing = garages.selectExpr(
        "player_id", "0L AS tank_id", "0D AS score", "false AS hit"
    ).limit(0)
    best = union_all(
        [
            nothing,
            *(
                _select_top_tanks_in_block(garages, model, block, count)
                for block in blocks
            ),
        ]
    )
    ranked = top_rows_per_group(
        best, "player_id", [desc("score"), col("tank_id")], count
    )
    return ranked.select("player_id", "position", "tank_id", "score", "hit")


def recommendation_quality(
    garages: DataFrame, chosen: DataFrame, most_owned: DataFrame
) -> DataFrame:
    """One row: how many tanks the players took up later, and how many of them each list had named."""
    tallies = union_all(
        [
            garages.selectExpr("size(later) AS later_pairs"),
            chosen.selectExpr("int(hit) AS model_hits"),
            most_owned.selectExpr("int(hit) AS most_owned_hits"),
        ]
    )
    return tallies.agg(*sum_columns_or_zero(tallies.columns))
