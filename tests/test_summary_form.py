"""History tables are summarised row by row, and summaries in an outdated format are rebuilt."""

from tankledger.functions.days import Period
from tankledger.jobs.settled import Settled, read_history_for_change_detection, settle
from tankledger.schemas import PLAYERS
from tankledger.sources.warehouse import Warehouse
from tests.support import TODAY, day, make_df, values


def make_player_history(spark):
    """Build a summarised history: two rows before the period, one within it, and a latest with a null battle time."""
    times = {-50: day(-51), -40: day(-41), -9: day(-10), -1: None}
    rows = [
        dict(player_id=1, collected_date=day(n), last_battle_time=t, nickname=str(n))
        for n, t in times.items()
    ]
    warehouse = Warehouse(spark)
    warehouse.create(PLAYERS, make_df(spark, PLAYERS, rows))
    settle(warehouse, PLAYERS, Period(TODAY, 30))
    return warehouse


def test_summary_avoids_collect_list_and_keeps_only_battle_time_of_superseded_rows(
    spark, plans_run
):
    warehouse = make_player_history(spark)
    assert "collect_list" not in plans_run()
    assert values(
        Settled.of(warehouse, PLAYERS).summary(),
        "last_battle_time",
        "collected_date",
        "nickname",
    ) == [
        (day(-51), None, None),
        (day(-41), day(-40), "-40"),
        (day(-10), day(-9), "-9"),
        (None, day(-1), "-1"),
    ]
    assert values(read_history_for_change_detection(warehouse, PLAYERS, TODAY)) == [
        (1, day(-1), day(-10))
    ]


def test_summary_in_outdated_format_is_ignored_and_rebuilt(spark):
    warehouse = make_player_history(spark)
    metadata = warehouse.note("settled_players")
    warehouse.write_note(
        "settled_players",
        {name: value for name, value in metadata.items() if name != "form"},
    )
    assert not Settled.of(warehouse, PLAYERS)
    settle(warehouse, PLAYERS, Period(TODAY, 30))
    assert Settled.of(warehouse, PLAYERS).rows().count() == 3
