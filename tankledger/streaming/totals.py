"""Incrementally maintain each tank's lifetime totals from the tank history change feed.

The state stores the counters of every snapshot per player-tank pair. When a pair's latest row is updated or deleted,
both its old and new contributions are available, and their difference is added to the running totals.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, current_timestamp, lit, struct

from tankledger.functions.metrics import sum_columns
from tankledger.operators.joins import union_all
from tankledger.operators.signed import compute_signed_diff, compute_net_changes
from tankledger.operators.totals import (
    RUNNING_TOTALS,
    running_totals_exprs,
    signed_sums,
)
from tankledger.schemas import (
    BLACKLIST,
    COUNTERS,
    INT,
    PLAYER_TANK_KEY,
    Table,
    long_columns,
)
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.streaming.batches import StreamingJob, apply_stateful_update
from tankledger.streaming.changes import (
    ChangeSubscription,
    apply_change,
    get_current_values,
)

LIVE_TANK_TOTALS = Table(
    "tanks_stats_live",
    long_columns(["tank_id", "last_collected_date", "players_count", *COUNTERS]),
    key=["tank_id"],
)
BLACKLIST_CHANGES = Table(
    "listings", long_columns(PLAYER_TANK_KEY) | {"sign": INT}, PLAYER_TANK_KEY
)
# Totals are keyed by tank and day so that a tank's latest date is still known after deletes. The row count is bounded
# by tanks times days. Batches alternate between two `slot` partitions, each reading the previous batch's slot.
_TANK_DAY_KEY = ["tank_id", "collected_date"]
_RUNNING_TOTALS_TABLE = Table(
    "running_totals",
    long_columns([*_TANK_DAY_KEY, *RUNNING_TOTALS, "slot"]),
    _TANK_DAY_KEY,
    partition="slot",
)


def _replace_contributions(garage: dict, changes: Iterator[dict]) -> Iterator[dict]:
    """Apply a player's changes and yield the old (-1) and new (+1) contribution of each pair where they differ."""

    def get_contribution(pair_state: dict) -> tuple | None:
        return (
            None
            if pair_state["listed"] > 0
            else max(get_current_values(pair_state["days"]).items(), default=None)
        )

    old_contributions = {}
    for change in changes:
        pair_state = garage.setdefault(
            tank_id := str(change["tank_id"]), {"listed": 0, "days": {}}
        )
        if tank_id not in old_contributions:
            old_contributions[tank_id] = get_contribution(pair_state)
        if "counters" in change:
            apply_change(pair_state["days"], change, change["counters"])
        else:
            pair_state["listed"] += change["sign"]
    for tank_id, old in old_contributions.items():
        if (new := get_contribution(garage[tank_id])) != old:
            for sign, (day, counters) in filter(all, [(-1, old), (1, new)]):
                yield {
                    "tank_id": int(tank_id),
                    "collected_date": day,
                    "sign": sign,
                    "counters": counters,
                }


def _add_contributions(snapshots: DataFrame, blacklist_changes: DataFrame) -> DataFrame:
    """Compute signed contributions for an append-only history.

    Rows are never removed from the state, so built-in aggregates can maintain it. All rows in a batch, including a
    replayed batch, share one `current_timestamp()`, which distinguishes them from rows already in the state.
    """

    def build_contribution_expr(sign: int, rows_expr: str) -> str:
        is_blacklisted = f"aggregate(filter({rows_expr}, row -> row.counters IS NULL), 0, (net, row) -> net + row.sign) > 0"
        return f"{sign}, if({is_blacklisted}, NULL, array_max({rows_expr}))"

    row_struct = struct(
        "collected_date", "counters", "sign", current_timestamp().alias("arrival")
    )
    stack_args = f"{build_contribution_expr(1, 'held')}, {build_contribution_expr(-1, 'filter(held, row -> row.arrival != now)')}"
    return (
        union_all([snapshots, blacklist_changes])
        .select(*PLAYER_TANK_KEY, row_struct.alias("row"))
        .repartition(*PLAYER_TANK_KEY)
        .groupBy(PLAYER_TANK_KEY)
        .agg(collect_list("row").alias("held"))
        .withColumn("now", current_timestamp())
        .selectExpr("tank_id", f"stack(2, {stack_args}) AS (sign, newest)")
        .filter("newest.counters IS NOT NULL")
        .select("tank_id", "newest.collected_date", "sign", "newest.counters")
    )


def _stream_blacklist_changes(stream: StreamingJob) -> DataFrame:
    """Return the blacklist as a stream of signed pairs. Each run appends the changes since the previous run."""
    blacklist = stream.warehouse.read(BLACKLIST).dropna().distinct()
    if stream.store.has(BLACKLIST_CHANGES):
        changes = compute_signed_diff(
            compute_net_changes(stream.store.read(BLACKLIST_CHANGES)).drop("sign"),
            blacklist,
        )
        changes, change_count = checkpoint_with_metrics(changes, "count(*)")
        if change_count:
            stream.store.append(BLACKLIST_CHANGES, changes)
    return stream.seeds(BLACKLIST_CHANGES, lambda: blacklist.withColumn("sign", lit(1)))


def track_tank_totals(history: ChangeSubscription) -> None:
    """Maintain `LIVE_TANK_TOTALS` as the lifetime totals of the tank history, excluding blacklisted pairs."""
    stream = history.stream
    store = history.stream.store

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counter_exprs = [
            f"counters[{index}] AS {name}" for index, name in enumerate(COUNTERS)
        ]
        running_totals = (
            batch_df.selectExpr(*_TANK_DAY_KEY, "sign", *counter_exprs)
            .groupBy(_TANK_DAY_KEY)
            .agg(*signed_sums())
        )
        if batch_id:
            previous_totals = store.read(
                _RUNNING_TOTALS_TABLE, [(batch_id - 1) % 2]
            ).drop("slot")
            running_totals = (
                running_totals.unionByName(previous_totals)
                .groupBy(_TANK_DAY_KEY)
                .agg(*sum_columns(RUNNING_TOTALS))
            )
        running_totals = running_totals.filter("players_count > 0").withColumn(
            "slot", lit(batch_id % 2)
        )
        store.replace(
            _RUNNING_TOTALS_TABLE, running_totals, [batch_id % 2], balanced=False
        )
        last_day = F.max("collected_date").alias("last_collected_date")
        totals = (
            store.read(_RUNNING_TOTALS_TABLE, [batch_id % 2])
            .groupBy("tank_id")
            .agg(last_day, *sum_columns(RUNNING_TOTALS))
        )
        totals = totals.selectExpr(
            "tank_id", "last_collected_date", *running_totals_exprs()
        )
        stream.warehouse.replace(LIVE_TANK_TOTALS, totals, balanced=False)

    snapshots = history.changes.select(
        *PLAYER_TANK_KEY,
        "collected_date",
        "sign",
        "change",
        array(COUNTERS).alias("counters"),
    )
    if history.only_adds:
        stream.run(
            _add_contributions(snapshots, _stream_blacklist_changes(stream)),
            process_batch,
            "update",
        )
    else:
        output_schema = (
            "tank_id bigint, collected_date bigint, sign int, counters array<bigint>"
        )
        stream.run(
            apply_stateful_update(
                [snapshots, _stream_blacklist_changes(stream)],
                "player_id",
                _replace_contributions,
                output_schema,
            ),
            process_batch,
        )
    history.caught_up()
