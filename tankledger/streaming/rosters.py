"""Stream clan membership changes (joins and leaves) derived from incoming rosters."""

from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit

from tankledger.functions.days import utc_day_start
from tankledger.operators.joins import prepare_lookup, union_all
from tankledger.schemas import CLAN_MEMBERS, CLANS, LONG, STRING, Table, long_columns
from tankledger.sources.responses import FETCH_ORDER, ResponseDecoder
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.streaming.batches import StreamingJob, apply_stateful_update

ROSTER_CHANGES = Table(
    "roster_changes",
    {
        **long_columns(["response_id", "clan_id", "player_id", "fetched_at"]),
        "movement": STRING,
        "fetch_day": LONG,
    },
    key=["response_id", "clan_id", "player_id"],
    partition="fetch_day",
)
# A roster is bounded by the response size, but a clan's membership rows are unbounded. Clans above this threshold
# keep their members in a separate table and have a null `opening` roster.
LARGEST_OPENING = 10_000

_OPENING_ROSTERS = Table(
    "opening_rosters",
    {"clan_id": LONG, "opening": CLANS.types["members_ids"]},
    ["clan_id"],
)
_LARGE_CLANS = Table("members_of_large_clans", CLAN_MEMBERS.types, ["clan_id"])
_COMPARISON = """clan_id bigint, fetched_at bigint, response_id bigint, roster array<bigint>, previous array<bigint>,
    is_redone boolean"""


def _compare_rosters(clan: dict, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each new roster with its predecessor, and re-emit stored rosters whose predecessor changed.

    The state stores each roster as its symmetric difference from the previous one.
    """
    stored_rosters, roster = {}, set()
    for *fetch_key, delta in clan.get("fetches", ()):
        stored_rosters[tuple(fetch_key)] = roster = roster ^ set(delta)
    rosters = dict(stored_rosters)
    for row in rows:
        if "roster" in row:
            rosters[itemgetter(*FETCH_ORDER)(row)] = set(row["roster"])
        else:
            clan["opening"] = row.get("opening")
    clan["fetches"], previous, previous_is_new = [], clan.get("opening", []), False
    for fetch_key, roster in sorted(rosters.items()):
        if previous_is_new or fetch_key not in stored_rosters:
            comparison = {
                "roster": list(roster),
                "previous": previous,
                "is_redone": fetch_key in stored_rosters,
            }
            yield dict(
                zip(FETCH_ORDER, fetch_key), clan_id=row["clan_id"], **comparison
            )
        clan["fetches"].append(
            [*fetch_key, sorted(roster ^ set(previous if clan["fetches"] else ()))]
        )
        previous = list(roster)
        previous_is_new = fetch_key not in stored_rosters


def _load_initial_rosters(stream: StreamingJob) -> DataFrame:
    members = stream.warehouse.read(CLAN_MEMBERS).filter("clan_id IS NOT NULL")
    large_clans = prepare_lookup(
        members.groupBy("clan_id")
        .count()
        .filter(f"count > {LARGEST_OPENING}")
        .select("clan_id")
    )
    stream.store.replace(
        _LARGE_CLANS, members.join(large_clans, "clan_id", "left_semi")
    )
    small_clan_groups = members.join(large_clans, "clan_id", "left_anti").groupBy(
        "clan_id"
    )
    return union_all(
        [small_clan_groups.agg(collect_list("player_id").alias("opening")), large_clans]
    )


def _compute_membership_changes(
    rosters: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Diff each roster against `previous`, falling back to `members` when `previous` is null."""
    movements = [
        (
            "joined",
            rosters.selectExpr(
                "*", "explode(array_except(roster, previous)) AS player_id"
            ),
        ),
        (
            "left",
            rosters.selectExpr(
                "*", "explode(array_except(previous, roster)) AS player_id"
            ),
        ),
    ]
    if members is not None:
        first_rosters = rosters.filter("previous IS NULL")
        roster_members = first_rosters.selectExpr("*", "explode(roster) AS player_id")
        movements.append(
            ("joined", roster_members.join(members, members.columns, "left_anti"))
        )
        movements.append(
            (
                "left",
                members.join(first_rosters, "clan_id").filter(
                    "NOT array_contains(roster, player_id)"
                ),
            )
        )
    return union_all(
        df.withColumn("movement", lit(name)).select(ROSTER_CHANGES.columns)
        for name, df in movements
    )


def track_rosters(responses: DataFrame, stream: StreamingJob) -> None:
    """Maintain `ROSTER_CHANGES` as the differences between each clan's consecutive rosters in fetch order.

    A clan's first roster is compared with a snapshot of the membership table from the job's first run. A
    late-arriving roster becomes the next roster's predecessor, so that roster's changes are recomputed and replaced.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        rosters, fetch_days, recomputed_days, large_clan_count = (
            checkpoint_with_metrics(
                batch_df.withColumn("fetch_day", utc_day_start("fetched_at")),
                "collect_set(fetch_day)",
                "collect_set(if(is_redone, fetch_day, NULL))",
                "count_if(previous IS NULL)",
            )
        )
        movements = _compute_membership_changes(
            rosters, stream.store.read(_LARGE_CLANS) if large_clan_count else None
        )
        stream.revise(
            ROSTER_CHANGES,
            rosters.select("fetch_day", "response_id", "clan_id"),
            movements,
            fetch_days,
            recomputed_days,
        )

    roster_expr = "array_distinct(array_compact(members_ids)) AS roster"
    rosters = (
        ResponseDecoder(responses)
        .clans()
        .selectExpr("clan_id", *FETCH_ORDER, roster_expr)
    )
    initial_rosters = stream.seeds(
        _OPENING_ROSTERS, lambda: _load_initial_rosters(stream)
    )
    stream.run(
        apply_stateful_update(
            [rosters, initial_rosters], "clan_id", _compare_rosters, _COMPARISON
        ),
        process_batch,
    )
