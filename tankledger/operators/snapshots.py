"""Pick and compare the rows of a change-only history.

A history has at most one row per key and day. So the calendar bounds every group here, and windows over a player
or a pair cannot become hot however the rows are spread over tanks and clans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number

from tankledger.functions.days import Period
from tankledger.schemas import PLAYER_TANK_KEY, REPORT_COUNTERS
from tankledger.sources.responses import FETCH_ORDER


def history_window(keys: list[str]) -> WindowSpec:
    """The rows of each key, oldest first."""
    return Window.partitionBy(*keys).orderBy("collected_date")


def filter_as_of(history: DataFrame, as_of: int) -> DataFrame:
    """What the run of day `as_of` could see, so that a past day can be computed again."""
    return history.filter(f"collected_date <= {as_of}")


def collect_distinct_days(rows: DataFrame, column: str = "collected_date") -> list[int]:
    """The days that occur in a column, in order. The calendar bounds their number."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def latest_snapshot(
    history: DataFrame, keys: list[str], day: str = "collected_date"
) -> DataFrame:
    """Each key's whole row of its greatest day; nulls in it are never filled from older rows.

    A key has one row per day, so every `max_by` picks the same row. Going column by column gives a hash aggregate,
    and lets columns that the caller does not use drop out of the scan.
    """
    picks = [
        expr(f"max_by({name}, {day}) AS {name}")
        for name in history.columns
        if name not in keys
    ]
    return history.groupBy(*keys).agg(*picks)


def get_latest_by_condition(
    history: DataFrame, keys: list[str], columns: Sequence[str], **conditions: str
) -> DataFrame:
    """One row per key with a struct for each named SQL condition: the newest row that meets it, if any.

    Any number of conditions share one scan and one shuffle. The rows are shuffled as they are, because a day's file
    holds each key once and a partial result, with a row per condition, would only be wider. They go by player or
    pair alone, as stored buckets do; a further key, such as the tier, follows from those.
    """
    picks = [
        f"max_by(snapshot, collected_date) FILTER (WHERE {sql}) AS {name}"
        for name, sql in conditions.items()
    ]
    packed = history.withColumn("snapshot", expr(f"struct({', '.join(columns)})"))
    return (
        packed.repartition(*[key for key in keys if key in PLAYER_TANK_KEY])
        .groupBy(*keys)
        .agg(*map(expr, picks))
    )


def get_latest_fetched(
    decoded: DataFrame, keys: list[str], order: Sequence[str] = tuple(FETCH_ORDER)
) -> DataFrame:
    """Each key's last decoded row in fetch order. An id answered very often is reduced before the shuffle."""
    values = ", ".join(name for name in decoded.columns if name not in keys)
    latest = expr(f"max_by(struct({values}), struct({', '.join(order)})) AS latest")
    return decoded.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_latest_partition(rows: DataFrame, day: str = "calculated_date") -> DataFrame:
    """The rows of the table-wide greatest day, unlike `latest_snapshot`, which takes each key's own."""
    return rows.filter(col(day) == rows.agg(F.max(day)).scalar())


def select_mode_counters(players: DataFrame, mode: str = "all") -> DataFrame:
    """Give one mode's counters their plain names, so that account rows can be treated like tank rows."""
    return players.withColumnsRenamed(
        {f"stat_{mode}_{name}": name for name in REPORT_COUNTERS}
    )


def compute_counter_deltas(
    history: DataFrame, keys: list[str], counters: Sequence[str]
) -> DataFrame:
    """Turn lifetime counters into what was played since the key's previous row.

    Only rows that gained battles are kept, so first sightings, repeats and resets drop out.
    """
    window = history_window(keys)
    gained = [(col(name) - lag(name).over(window)).alias(name) for name in counters]
    lifetime = col("battles").alias("lifetime_battles")
    return history.select(
        *keys, "collected_date", "last_battle_time", lifetime, *gained
    ).filter("battles > 0")


def repeated_snapshots(
    history: DataFrame, keys: list[str], earlier: DataFrame | None = None
) -> DataFrame:
    """The key, day and time of each row that repeats an earlier row's battle time. Null times equal each other.

    If the history is only the latest days, `earlier` has each key's `times` of all the days before.
    """
    sighting = row_number().over(history_window([*keys, "last_battle_time"]))
    if earlier is not None:
        history = history.join(earlier.select(*keys, "times"), keys, "left")
        sighting += expr(
            "int(exists(times, time -> time <=> last_battle_time) IS TRUE)"
        )
    repeats = history.withColumn("sighting", sighting).filter("sighting > 1")
    return repeats.select(*keys, "collected_date", "last_battle_time")


def compact_history(history: DataFrame, keys: list[str], cutoff: int) -> DataFrame:
    """The rows with only what later runs can still ask of them, if their periods begin at the cutoff or after it.

    A key's newest row, its baseline, and the rows played since the cutoff, which will be baselines in turn, stay whole.
    The others keep only their key and battle time, and can be condensed again with later rows. The row that `is_newest`
    also has the key's `greatest_time`.
    """
    series = f"OVER (PARTITION BY {', '.join(keys)})"
    always_kept = [*keys, "last_battle_time"]
    marked = history.repartition(*keys).selectExpr(
        "*",
        f"collected_date = max(collected_date) {series} AS is_newest",
        f"collected_date = max(if(last_battle_time < {cutoff}, collected_date, NULL)) {series} AS is_baseline",
        f"max(last_battle_time) {series} AS greatest_time",
    )
    is_needed = f"is_newest OR is_baseline OR last_battle_time >= {cutoff}"
    return marked.selectExpr(
        *[
            name if name in always_kept else f"if({is_needed}, {name}, NULL) AS {name}"
            for name in history.columns
        ],
        "is_newest",
        "if(is_newest, greatest_time, NULL) AS greatest_time",
    )


def collect_battle_times(history: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's `times`: the battle times of its rows, a null one included."""
    return history.groupBy(*keys).agg(
        expr("collect_list(struct(last_battle_time)).last_battle_time AS times")
    )


def find_superseded_snapshots(
    history: DataFrame, keys: list[str], period: Period
) -> DataFrame:
    """The key and day of each row that no lifetime result, and none of the period or a shorter one, needs from now on.

    Those are the rows collected and played before the cutoff, except each key's newest and its baseline.
    """
    series = Window.partitionBy(*keys)
    needed = [
        F.max(expr(f"if({side}, collected_date, NULL)")).over(series)
        for side in ("true", period.before)
    ]
    return (
        filter_as_of(history, period.as_of)
        .withColumn("needed", col("collected_date").isin(*needed))
        .filter(
            f"greatest(collected_date, last_battle_time) < {period.cutoff} AND needed IS NOT TRUE"
        )
        .select(*keys, "collected_date")
    )


def exclude_blacklist(pairs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Leave out the listed pairs; a listed player's other tanks stay."""
    return pairs.join(blacklist.distinct(), PLAYER_TANK_KEY, "left_anti")


def get_current_pairs(
    history: DataFrame, blacklist: DataFrame | None = None
) -> DataFrame:
    """Each pair's newest row. The blacklist comes second, so that its join reuses the shuffle by pair."""
    pairs = latest_snapshot(history, PLAYER_TANK_KEY)
    return pairs if blacklist is None else exclude_blacklist(pairs, blacklist)


def with_tier(
    rows: DataFrame,
    tanks: DataFrame,
    tiers: Sequence[int] | None = None,
    min_tier: int | None = None,
) -> DataFrame:
    """Add `tank_name` and `tier`, keeping the wanted tiers. Unknown tanks and null tiers always drop out."""
    catalogue = tanks.filter("tier IS NOT NULL")
    if tiers is not None:
        catalogue = catalogue.filter(col("tier").isin(*tiers))
    if min_tier is not None:
        catalogue = catalogue.filter(col("tier") >= min_tier)
    return rows.join(catalogue, "tank_id")
