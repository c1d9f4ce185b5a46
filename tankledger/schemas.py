"""Table definitions: schemas, keys and partitioning.

Timestamps are epoch seconds. A *day* is a midnight timestamp, in UTC unless the warehouse was migrated to another
time zone. A *pair* is a (player, tank) combination. Counters are lifetime totals except in period tables.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()

PLAYER_KEY = ["player_id"]
PLAYER_TANK_KEY = ["player_id", "tank_id"]

# Counters reported by the game API for each of an account's battle modes and tanks.
COUNTERS = [
    "battles",
    "damage_dealt",
    "damage_received",
    "frags",
    "hits",
    "losses",
    "shots",
    "spotted",
    "survived_battles",
    "win_and_survived",
    "wins",
]
# Counters shown in player reports, in column order.
REPORT_COUNTERS = [
    "wins",
    "battles",
    "shots",
    "hits",
    "spotted",
    "survived_battles",
    "win_and_survived",
    "damage_dealt",
    "damage_received",
]
# Regular and rating battles are counted separately.
MODES = ["all", "rating"]
MODE_COUNTERS = [f"stat_{mode}_{counter}" for mode in MODES for counter in COUNTERS]
DAY_COLUMNS = ["collected_date", "date_int", "calculated_date"]
# Default period lengths, in days, for the aggregate tables.
PERIOD_DAYS = (30, 90)


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table. `key` is the logical primary key and is not enforced by storage.

    `partition` names either a table column or a partition column derived from the SQL expression `filed_by`.
    """

    name: str
    types: dict[str, DataType]
    key: list[str]
    partition: str | None = None
    filed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ids(self) -> list[str]:
        """Key columns excluding the partition column. These identify an entity in a history or daily table."""
        return [name for name in self.key if name != self.partition]

    @property
    def order(self) -> list[str]:
        """Sort columns within a partition: `endpoint` if present, then the key. Keyless tables sort by all columns."""
        return (
            [*{"endpoint"} & set(self.types), *self.ids] if self.key else self.columns
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


def long_columns(names: Iterable[str]) -> dict[str, DataType]:
    """Declare the named columns as bigint."""
    return dict.fromkeys(names, LONG)


RESPONSES = Table(
    "api_responses",
    {
        "response_id": LONG,
        "endpoint": STRING,
        "requested_ids": ArrayType(LONG),
        "fetched_at": LONG,
        "body": STRING,
    },
    key=["response_id"],
    partition="fetch_day",
    filed_by="fetched_at - pmod(fetched_at, 86400)",
)
TANK_HISTORY = Table(
    "player_tanks_stats",
    {
        **long_columns([*PLAYER_TANK_KEY, "collected_date", "last_battle_time"]),
        "mark_of_mastery": INT,
        **long_columns(COUNTERS),
    },
    key=[*PLAYER_TANK_KEY, "collected_date"],
    partition="collected_date",
)
PLAYERS = Table(
    "players",
    {
        "player_id": LONG,
        "collected_date": LONG,
        "nickname": STRING,
        "clan_id": LONG,
        "clan_tag": STRING,
        "clan_name": STRING,
        **long_columns(
            ["last_battle_time", *MODE_COUNTERS, "stat_rating_capture_points"]
        ),
        "stat_rating_mm_rating": DOUBLE,
    },
    key=["player_id", "collected_date"],
    partition="collected_date",
)
CLANS = Table(
    "clans",
    {
        "clan_id": LONG,
        "name": STRING,
        "tag": STRING,
        "members_count": INT,
        "leader_name": STRING,
        "members_ids": ArrayType(LONG),
        "collected_date": LONG,
    },
    key=["clan_id"],
)
CLAN_MEMBERS = Table(
    "clan_members", long_columns(["player_id", "clan_id"]), key=PLAYER_KEY
)
TANKS = Table(
    "tanks", {"tank_id": LONG, "tank_name": STRING, "tier": INT}, key=["tank_id"]
)
BLACKLIST = Table("blacklist", long_columns(PLAYER_TANK_KEY), key=PLAYER_TANK_KEY)
RUN_DAYS = Table(
    "date_reference", {"date_int": LONG, "date_readable": DATE}, key=["date_int"]
)
ERROR_LOG = Table(
    "error_log",
    {
        "logged_at": LONG,
        **dict.fromkeys(
            ["endpoint", "error_field", "error_code", "error_message", "ids"], STRING
        ),
    },
    key=[],
)

INPUT_TABLES = [
    TANK_HISTORY,
    PLAYERS,
    RESPONSES,
    CLANS,
    CLAN_MEMBERS,
    TANKS,
    BLACKLIST,
    ERROR_LOG,
    RUN_DAYS,
]
# A missing required table means the input directory is wrong, so jobs must not treat it as empty.
REQUIRED_TABLES = [table for table in INPUT_TABLES if table is not ERROR_LOG]
HISTORIES = [PLAYERS, TANK_HISTORY]
ARCHIVES = {
    history: replace(history, name=f"{history.name}_archive") for history in HISTORIES
}
# Change data feeds: rows inserted (`sign` 1) and deleted (-1) by each history write, with sequence number `change`.
CHANGE_FEEDS = {
    history: Table(
        f"{history.name}_changes",
        history.types | {"sign": INT, "change": LONG},
        history.key,
        "change",
    )
    for history in HISTORIES
}
# These tables hold raw or manually maintained data and may contain duplicate rows.
TABLES_ALLOWING_DUPLICATES = [RESPONSES, BLACKLIST]
VERSION_CHANGES = Table(
    "version_changes",
    {"version": INT, "table_name": STRING, "rows_added": LONG, "rows_removed": LONG},
    key=["version", "table_name"],
    partition="version",
)
# External inputs and audit logs are not versioned, so rolling back a run leaves them unchanged.
UNVERSIONED_TABLE_NAMES = {
    table.name for table in (RESPONSES, TANKS, BLACKLIST, ERROR_LOG, VERSION_CHANGES)
}
# (child, column, parent): the column has the same name in both tables.
FOREIGN_KEYS = [
    (TANK_HISTORY, "player_id", PLAYERS),
    (CLAN_MEMBERS, "player_id", PLAYERS),
    (BLACKLIST, "player_id", PLAYERS),
    (TANK_HISTORY, "tank_id", TANKS),
    (BLACKLIST, "tank_id", TANKS),
    (PLAYERS, "clan_id", CLANS),
    (CLAN_MEMBERS, "clan_id", CLANS),
]


def _define_daily_table(
    name: str, id_columns: list[str], value_types: dict[str, DataType]
) -> Table:
    key = [*id_columns, "calculated_date"]
    return Table(
        name, {**long_columns(key), **value_types}, key=key, partition="calculated_date"
    )


_TANK_TOTAL_TYPES = long_columns(["players_count", *COUNTERS])


@cache
def tank_period_table(days: int) -> Table:
    """Return the per-tank aggregate table definition for the given period length."""
    return _define_daily_table(f"tanks_stats_{days}d", ["tank_id"], _TANK_TOTAL_TYPES)


@cache
def player_period_table(days: int) -> Table:
    """Return the per-player aggregate table definition for the given period length."""
    return _define_daily_table(
        f"players_stats_{days}d",
        PLAYER_KEY,
        {"nickname": STRING, **long_columns(MODE_COUNTERS)},
    )


def daily_aggregates(period_days: Iterable[int]) -> list[Table]:
    """Return the aggregate tables written by a daily cycle with the given period lengths."""
    period_tables = [
        table_factory(days)
        for days in period_days
        for table_factory in (tank_period_table, player_period_table)
    ]
    return [TANK_LIFETIME_STATS, *period_tables]


TANK_LIFETIME_STATS = _define_daily_table("tanks_stats", ["tank_id"], _TANK_TOTAL_TYPES)
PAIR_FEATURES = _define_daily_table(
    "player_tanks_analytics",
    PLAYER_TANK_KEY,
    {
        pattern.format(metric): data_type
        for pattern in ["player_{}", "player_tank_{}", "player_tank_{}_30d"]
        for metric, data_type in {
            "winrate": DOUBLE,
            "battles": LONG,
            "damage_dealt": LONG,
        }.items()
    },
)
TANK_PROFILE = Table(
    "tanks_analytics",
    {
        "tank_id": LONG,
        "tank_name": STRING,
        "players_count": LONG,
        "players_avg_winrate": DOUBLE,
        "players_weighted_winrate": DOUBLE,
        "tank_battles": LONG,
        "tank_damage_dealt": LONG,
        "players_avg_damage_dealt": LONG,
        "players_weighted_damage_dealt": LONG,
        "tank_battles_30d": LONG,
        "tank_damage_dealt_30d": LONG,
        "tank_avg_winrate": DOUBLE,
        "tank_weighted_winrate": DOUBLE,
        "tank_avg_winrate_30d": DOUBLE,
        "tank_weighted_winrate_30d": DOUBLE,
    },
    key=["tank_id"],
)
AUDIENCE_SKETCHES = Table(
    "tank_audience_sketches",
    {"tank_id": LONG, "month_start": DATE, "snapshots": LONG, "players": BinaryType()},
    key=["tank_id", "month_start"],
)
