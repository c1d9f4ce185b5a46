"""Data quality checks. File storage does not enforce primary or foreign keys, so violations are reported instead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, lag, lit

from tankledger.operators.joins import union_all
from tankledger.operators.keys import has_null, key_value
from tankledger.operators.membership import explode_rosters
from tankledger.operators.ranking import top_rows
from tankledger.operators.snapshots import (
    get_current_pairs,
    latest_snapshot,
    history_window,
)
from tankledger.schemas import (
    COUNTERS,
    DAY_COLUMNS,
    DOUBLE,
    PLAYER_TANK_KEY,
    PLAYER_KEY,
    STRING,
    Table,
)

# Aggregates for quickly comparing a table across runs. Each table uses the first of these columns that it contains.
CONTROL_TOTALS = {
    "date_int": "max",
    "members_count": "sum",
    "stat_all_battles": "sum",
    "battles": "sum",
    "clan_id": "count",
    "logged_at": "sum",
}

# Predicates that flag a tank snapshot as anomalous. A comparison with null is not a violation.
ANOMALY_RULES = {
    "negative_counter": f"least({', '.join(COUNTERS)}) < 0",
    "results_exceed_battles": "wins + losses > battles",
    "hits_exceed_shots": "hits > shots",
    "survival_mismatch": "win_and_survived > least(wins, survived_battles)",
    "battles_decreased": "battles < previous_battles",
    "time_went_back": "last_battle_time < previous_time",
    "time_in_future": "last_battle_time >= collected_date + 86400",
}


def duplicate_groups(history: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row count and date range of each group of snapshots with duplicate `keys`."""
    return (
        history.groupBy(keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(collected_date) AS first_date"),
            F.expr("max(collected_date) AS last_date"),
        )
        .filter("row_count > 1")
    )


def summarize_duplicates(history: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row counting the duplicate groups, their extra rows (beyond one per group) and their total rows."""
    return duplicate_groups(history, keys).selectExpr(
        "count(*) AS duplicate_groups",
        "coalesce(sum(row_count - 1), 0) AS total_extra_rows",
        "coalesce(sum(row_count), 0) AS total_rows_in_duplicates",
    )


def top_duplicate_groups(
    history: DataFrame, keys: list[str], count: int = 10
) -> DataFrame:
    """Return the largest duplicate groups, breaking ties by key."""
    order_by = [desc("row_count"), *[asc_nulls_last(key) for key in keys]]
    largest_groups = top_rows(duplicate_groups(history, keys), order_by, count)
    return largest_groups.select(
        "position", *keys, "row_count", "first_date", "last_date"
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each table, plus a `total` row."""
    counts = union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return (
        counts.rollup("table_name")
        .agg(F.expr("sum(row_count) AS row_count"))
        .fillna({"table_name": "total"})
    )


def get_control_column(table: Table) -> str | None:
    """Return the column used for the table's control total, or None if it has none."""
    return next((name for name in CONTROL_TOTALS if name in table.types), None)


def compute_control_totals(
    tables: dict[Table, DataFrame], by_day: bool = False
) -> DataFrame:
    """Compute each table's `row_count` and `control_total`, grouped by `day_start` if `by_day` is set."""

    def aggregate_table(table: Table, df: DataFrame) -> DataFrame:
        column = get_control_column(table)
        day_expr = next((c for c in DAY_COLUMNS if c in table.types), "bigint(NULL)")
        total = F.expr(
            f"coalesce({CONTROL_TOTALS[column]}({column}), 0) AS control_total"
        )
        grouped = df.groupBy([F.expr(day_expr).alias("day_start")] * by_day)
        return grouped.agg(F.expr("count(*) AS row_count"), total).select(
            lit(table.name).alias("table_name"), "*"
        )

    return union_all(aggregate_table(table, df) for table, df in tables.items())


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's position, data type, null count and maximum length (strings only) in a single scan."""
    profile_exprs = [
        f"""struct(
            '{field.name}' AS column_name,
            {position} AS position,
            '{field.dataType.simpleString()}' AS data_type,
            count(*) - count(`{field.name}`) AS null_count,
            {f'max(length(`{field.name}`))' if field.dataType == STRING else 'int(NULL)'} AS max_length)"""
        for position, field in enumerate(df.schema, 1)
    ]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, formatted as comma-separated strings."""
    return (
        df.groupBy(keys)
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr(
            f"{key_value(keys)} AS key_value",
            "row_count",
            f"{has_null(keys)} AS has_null",
        )
        .filter("row_count > 1 OR has_null")
    )


def orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null values of `column` that are missing from `parent`, with their row counts.

    Both sides are deduplicated before the join.
    """
    key_counts = (
        child.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS row_count"))
    )
    return key_counts.join(
        parent.select(column).distinct(), column, "left_anti"
    ).withColumnRenamed(column, "key_value")


def find_counter_anomalies(history: DataFrame) -> DataFrame:
    """Return one row per tank snapshot and violated rule in `ANOMALY_RULES`."""
    lag_cols = {"previous_battles": "battles", "previous_time": "last_battle_time"}
    violations_sql = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in ANOMALY_RULES.items()
    )
    return (
        history.withColumns(
            {
                name: lag(column).over(history_window(PLAYER_TANK_KEY))
                for name, column in lag_cols.items()
            }
        )
        .filter(" OR ".join(ANOMALY_RULES.values()))
        .selectExpr(
            *PLAYER_TANK_KEY,
            "collected_date",
            f"explode(array({violations_sql})) AS rule_name",
        )
        .filter("rule_name IS NOT NULL")
    )


def account_tank_reconciliation(players: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each account's battle count with the sum over its tanks. `tanks_behind` means tank data is missing."""
    accounts = latest_snapshot(players, PLAYER_KEY).selectExpr(
        "player_id", "stat_all_battles AS account_battles", "true AS known"
    )
    pairs = get_current_pairs(history)
    tank_totals = pairs.groupBy(PLAYER_KEY).agg(
        F.expr("count(*) AS tanks"), F.expr("sum(battles) AS tank_battles")
    )
    status_sql = """CASE
        WHEN known IS NULL THEN 'no_account'
        WHEN tanks IS NULL THEN 'no_tanks'
        WHEN account_battles = tank_battles THEN 'match'
        WHEN account_battles > tank_battles THEN 'tanks_behind'
        WHEN account_battles < tank_battles THEN 'tanks_ahead'
        ELSE 'unknown' END"""
    return accounts.join(tank_totals, PLAYER_KEY, "full").selectExpr(
        "player_id",
        "account_battles",
        "coalesce(tanks, 0) AS tanks_count",
        "tank_battles",
        "account_battles - tank_battles AS difference",
        f"{status_sql} AS status",
    )


def check_roster_consistency(clans: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each clan's declared size, stored roster and membership rows, counting unmatched players on each side."""
    roster_entries = explode_rosters(clans).selectExpr(
        "clan_id", "player_id", "true AS listed"
    )
    memberships = members.filter("clan_id IS NOT NULL").selectExpr(
        "clan_id", "player_id", "true AS recorded"
    )
    count_exprs = {
        "roster_size": "count(listed)",
        "member_rows": "count(recorded)",
        "only_on_roster": "count_if(recorded IS NULL)",
        "only_in_members": "count_if(listed IS NULL)",
    }
    counts = (
        roster_entries.join(memberships, ["clan_id", "player_id"], "full")
        .groupBy("clan_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    return (
        clans.select("clan_id", "members_count")
        .join(counts, "clan_id", "full")
        .fillna(0, list(count_exprs))
        .withColumn(
            "consistent",
            F.expr(
                "only_on_roster + only_in_members = 0 AND members_count <=> roster_size"
            ),
        )
    )


def diff_rows(
    before: DataFrame, after: DataFrame, keys: list[str], tolerance: float = 0.0
) -> DataFrame:
    """Return each changed key with its `change_type` (insert, update or delete) and, for updates, `changed_columns`.

    `key_value` and the sorted column names are comma-separated. Comparisons are null-safe, NaN equals NaN, and
    doubles within `tolerance` are considered equal.
    """
    value_cols = sorted(set(before.columns) - set(keys))
    diff_exprs = []
    for name in value_cols:
        tolerance_sql = f" OR abs(old.{name} - new.{name}) <= {tolerance}D" * (
            before.schema[name].dataType == DOUBLE
        )
        diff_exprs.append(
            f"if(old.{name} <=> new.{name}{tolerance_sql}, NULL, '{name}')"
        )
    struct_sql = f"struct({', '.join(value_cols)})"
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.selectExpr(*keys, f"{struct_sql} AS old")
        .join(after.selectExpr(*keys, f"{struct_sql} AS new"), keys, "full")
        .selectExpr(
            f"concat_ws(',', {', '.join(keys)}) AS key_value",
            f"{change_type_sql} AS change_type",
            f"if(change_type = 'update', concat_ws(',', {', '.join(diff_exprs)}), NULL) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
