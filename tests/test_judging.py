"""Test that change detection counts unchanged API records without retaining them."""

from tankledger.jobs import ingest
from tankledger.jobs.counts import StepCounts
from tankledger.jobs.run import Run
from tankledger.plans.defaults import RUN_DAY
from tankledger.sources.responses import ACCOUNT_INFO
from tankledger.sources.warehouse import Warehouse
from tests.support import TODAY, day, response, write_tables


def test_only_changed_accounts_are_passed_to_writes(spark, tmp_path, monkeypatch):
    def count_and_store(run, table, df, count):
        row_counts.append(df.count())
        original_store(run, table, df, count)

    history = [
        dict(player_id=player, collected_date=day(-1), last_battle_time=5)
        for player in range(3)
    ]
    api_response = response(
        1,
        ACCOUNT_INFO,
        TODAY,
        {player: {"last_battle_time": 4 + player} for player in range(3)},
    )
    run = Run(
        Warehouse(
            spark,
            source=write_tables(
                tmp_path, players=history, api_responses=[api_response]
            ),
        ),
        RUN_DAY,
    )
    row_counts = []
    original_store = ingest._store_changed
    monkeypatch.setattr(ingest, "_store_changed", count_and_store)
    assert ingest.update_players(run) == StepCounts(saved=1, unchanged=2)
    assert ingest.update_players(run) == StepCounts(saved=0, unchanged=3)
    assert row_counts == [1, 1, 0, 0]
