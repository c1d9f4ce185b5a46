"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tankledger.jobs.upkeep import migrate_time_zone
from tankledger.plans import streams, streams_sql
from tankledger.plans.aggregates import tank_lifetime_stats
from tankledger.plans.refresh import clean_tank_history, import_tables
from tankledger.schemas import ERROR_LOG, PLAYERS, RESPONSES, TANK_HISTORY
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tankledger.sources.warehouse import Warehouse
from tankledger.streaming import rosters
from tankledger.streaming.batches import StreamingJob
from tankledger.streaming.replay import LOOKUP_WINDOW_SECONDS, revise_slots
from tankledger.streaming.streaks import MAX_GAP_SECONDS, STREAK_CHANGES
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    TODAY,
    assert_matches_sql,
    data_files,
    day,
    make_df,
    append_data_file,
    response,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_tank_ingest, RESPONSES, streams_sql.STREAM_TANK_INGEST),
        (streams.stream_player_ingest, RESPONSES, streams_sql.STREAM_PLAYER_INGEST),
        (streams.stream_roster_changes, RESPONSES, streams_sql.STREAM_ROSTER_CHANGES),
        (streams.stream_api_health, RESPONSES, streams_sql.STREAM_API_HEALTH),
        (streams.stream_tank_totals, TANK_HISTORY, streams_sql.STREAM_TANK_TOTALS),
        (streams.stream_activity_streaks, PLAYERS, streams_sql.STREAM_ACTIVITY_STREAKS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_with_out_of_order_input_crash_and_restarts(
    spark, tmp_path, monkeypatch, job, table, sql
):
    monkeypatch.setattr(rosters, "LARGEST_OPENING", 3)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    tables = generate_edge_case_tables(3)
    first, second, third = (tables[table.name][start::3] for start in range(3))
    append_data_file(data_dir, table, first)
    job(spark, write_tables(data_dir, **tables), output_dir)

    def crash_after_output_write(write):
        def write_and_crash(warehouse, target_table, *args, **kwargs):
            write(warehouse, target_table, *args, **kwargs)
            if warehouse.root == str(output_dir) or target_table is STREAK_CHANGES:
                raise RuntimeError("made to fail")

        return write_and_crash

    append_data_file(data_dir, table, second)
    append_data_file(data_dir, table, third)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        for name in ("replace", "append"):
            patch.setattr(
                Warehouse, name, crash_after_output_write(getattr(Warehouse, name))
            )
        job(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), data_dir, sql
    )

    files = data_files(output_dir)
    job(spark, data_dir, output_dir)
    assert data_files(output_dir) == files


def test_late_response_retracts_later_row_and_restores_overwritten_row(spark, tmp_path):
    def make_response(response_id, day_offset):
        tanks = [
            {"tank_id": tank, "last_battle_time": 50, "all": {"battles": response_id}}
            for tank in (7, 8)
        ]
        return response(response_id, TANK_STATS, day(day_offset), {1: tanks})

    def run_ingest():
        return values(
            streams.stream_tank_ingest(spark, tmp_path, tmp_path / "out"),
            "tank_id",
            "collected_date",
            "battles",
        )

    failed_response = make_response(9, 1) | {"body": ""}
    append_data_file(tmp_path, RESPONSES, [make_response(2, 1), failed_response])
    write_tables(
        tmp_path,
        player_tanks_stats=[
            dict(player_id=1, tank_id=7, collected_date=day(1), last_battle_time=40)
        ],
    )
    assert run_ingest() == [(7, day(1), 2), (8, day(1), 2)]
    append_data_file(tmp_path, RESPONSES, [make_response(1, 0), failed_response])
    assert run_ingest() == [(7, day(0), 1), (7, day(1), None), (8, day(0), 1)]
    assert Warehouse(spark, tmp_path / "out").read(ERROR_LOG).count() == 1


def test_clan_lookup_joins_to_account_across_batches_and_midnight(spark, tmp_path):
    def ingest_and_get_clan_ids(*responses):
        append_data_file(tmp_path, RESPONSES, responses)
        return values(
            streams.stream_player_ingest(
                spark, write_tables(tmp_path), tmp_path / "out"
            ),
            "clan_id",
        )

    assert ingest_and_get_clan_ids(
        response(1, ACCOUNT_INFO, TODAY - 1, {1: {"last_battle_time": 5}})
    ) == [(None,)]
    inside_window, outside_window = [
        response(n, CLAN_LOOKUP, TODAY - 1 + n, {1: {"clan_id": n}}) for n in (600, 601)
    ]
    assert ingest_and_get_clan_ids(inside_window, outside_window) == [(600,)]


def test_late_roster_backdates_membership_change(spark, tmp_path):
    for n in (2, 1):
        append_data_file(
            tmp_path,
            RESPONSES,
            [response(n, CLAN_INFO, day(n), {10: {"members_ids": [5]}})],
        )
        changes = streams.stream_roster_changes(
            spark, write_tables(tmp_path), tmp_path / "out"
        )
        assert values(changes) == [(n, 10, 5, day(n), "joined")]


def test_late_snapshot_merges_two_streaks(spark, tmp_path):
    battle_times = [1, 1 + MAX_GAP_SECONDS, 1 + 2 * MAX_GAP_SECONDS]
    rows = [
        dict(player_id=1, collected_date=day(n), last_battle_time=time)
        for n, time in enumerate([*battle_times, 1])
    ]
    append_data_file(tmp_path, PLAYERS, rows[::2])
    assert (
        streams.stream_activity_streaks(spark, tmp_path, tmp_path / "out").count() == 2
    )
    append_data_file(tmp_path, PLAYERS, rows[1::2])
    assert values(
        streams.stream_activity_streaks(spark, tmp_path, tmp_path / "out")
    ) == [(1, 1, battle_times[-1], 3)]


def test_totals_support_date_partitioned_history(spark, awkward_dir, tmp_path):
    Warehouse(spark, tmp_path, awkward_dir).load(TANK_HISTORY)
    write_tables(tmp_path, blacklist=generate_edge_case_tables(2)["blacklist"])
    assert_matches_sql(
        streams.stream_tank_totals(spark, tmp_path),
        awkward_dir,
        streams_sql.STREAM_TANK_TOTALS,
    )


def test_totals_accumulate_across_batches_using_two_state_partitions(spark, tmp_path):
    tables = generate_edge_case_tables(4)
    for start in range(6):
        append_data_file(tmp_path, TANK_HISTORY, tables[TANK_HISTORY.name][start::6])
        if start == 4:
            append_data_file(tmp_path, TANK_HISTORY, [])
    result = streams.stream_tank_totals(
        spark, write_tables(tmp_path, **tables), tmp_path / "out", files_per_batch=1
    )
    assert_matches_sql(result, tmp_path, streams_sql.STREAM_TANK_TOTALS)
    assert (
        len(list((tmp_path / "out").glob("_streams/*/running_totals.parquet/slot=*")))
        == 2
    )


def test_ingest_runs_in_place_on_a_warehouse(spark, awkward_dir, tmp_path):
    import_tables(spark, awkward_dir, tmp_path)
    result = streams.stream_player_ingest(spark, tmp_path, tmp_path)
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_PLAYER_INGEST)


@pytest.mark.parametrize("place", ["ledger", "elsewhere"])
def test_totals_retract_row_removed_by_cleaning(spark, tmp_path, place):
    rows = [
        dict(
            player_id=1,
            tank_id=7,
            collected_date=day(-n),
            last_battle_time=5,
            battles=b,
        )
        for n, b in [(2, 10), (1, 99)]
    ]
    warehouse_dir = tmp_path / "ledger"
    import_tables(
        spark, write_tables(tmp_path / "in", player_tanks_stats=rows), warehouse_dir
    )
    assert values(
        streams.stream_tank_totals(spark, warehouse_dir, tmp_path / place), "battles"
    ) == [(99,)]
    clean_tank_history(spark, warehouse_dir, warehouse_dir)
    streaming_totals = values(
        streams.stream_tank_totals(spark, warehouse_dir, tmp_path / place), "battles"
    )
    assert (
        streaming_totals
        == values(tank_lifetime_stats(spark, warehouse_dir), "battles")
        == [(10,)]
    )


def test_ingest_uses_local_dates_and_does_not_duplicate_rows_from_other_jobs(
    spark, tmp_path
):
    def make_responses(n, fetched_at):
        stats = {"tank_id": 7, "last_battle_time": n, "all": {"battles": n}}
        return [
            response(n, TANK_STATS, fetched_at, {n: [stats]}),
            response(-n, ACCOUNT_INFO, fetched_at, {1: {}}),
        ]

    start = TODAY - 2 * 3600
    output_dir = tmp_path / "out"
    append_data_file(
        tmp_path, RESPONSES, make_responses(1, start - 1) + make_responses(2, start)
    )
    migrate_time_zone(
        warehouse := Warehouse(spark, output_dir, write_tables(tmp_path)),
        "Europe/Berlin",
    )
    assert values(
        streams.stream_player_ingest(spark, tmp_path, output_dir), "collected_date"
    ) == [(start - 86400,), (start,)]
    streams.stream_tank_ingest(spark, tmp_path, output_dir)
    warehouse.append(
        TANK_HISTORY,
        make_df(
            spark, TANK_HISTORY, [dict(player_id=3, tank_id=7, collected_date=start)]
        ),
    )
    append_data_file(tmp_path, RESPONSES, make_responses(3, start))
    stored = values(
        streams.stream_tank_ingest(spark, tmp_path, output_dir),
        "collected_date",
        "battles",
    )
    assert stored == [(start - 86400, 1), (start, 2), (start, 3)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_tank_ingest, RESPONSES),
        (streams.stream_player_ingest, RESPONSES),
        (streams.stream_roster_changes, RESPONSES),
        (streams.stream_tank_totals, TANK_HISTORY),
        (streams.stream_activity_streaks, PLAYERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_bytes_read_per_batch_do_not_scale_with_state_size(
    spark, tmp_path, monkeypatch, bytes_read, job, table
):
    def make_snapshots(count, day_offset):
        base_row = dict(tank_id=7, collected_date=day(day_offset))
        return [
            base_row
            | dict(player_id=n, clan_id=n, last_battle_time=day(day_offset) + n)
            for n in range(count)
        ]

    def make_responses(keys, time):
        entry = {
            "tank_id": 7,
            "last_battle_time": time,
            "all": {"battles": 1},
            "members_ids": [time],
        }
        payloads = {TANK_STATS: [entry], ACCOUNT_INFO: entry, CLAN_INFO: entry}
        return [
            response(time + n, name, time, dict.fromkeys(keys, payloads[name]))
            for n, name in enumerate(payloads)
        ]

    def measure_second_batch_bytes(key_count):
        data_dir = tmp_path / str(key_count)
        stored = make_snapshots(key_count, -9)
        append_data_file(
            data_dir,
            table,
            (
                make_responses(range(1000, key_count), TODAY)
                if table is RESPONSES
                else stored
            ),
        )
        append_data_file(
            data_dir,
            table,
            (
                make_responses(range(1000), TODAY + 9)
                if table is RESPONSES
                else make_snapshots(1000, 0)
            ),
        )
        write_tables(
            data_dir, players=stored, player_tanks_stats=stored, clan_members=stored
        )
        job(spark, data_dir, data_dir / "out", files_per_batch=1)
        return cumulative_bytes[-1] - cumulative_bytes[-2]

    def run_and_record_bytes(stream, df, batch_handler, *mode):
        original_run(
            stream,
            df,
            lambda *batch: batch_handler(*batch)
            or cumulative_bytes.append(bytes_read()),
            *mode,
        )

    cumulative_bytes = []
    original_run = StreamingJob.run
    monkeypatch.setattr(StreamingJob, "run", run_and_record_bytes)
    assert (
        0
        < measure_second_batch_bytes(11_000)
        < 1.25 * measure_second_batch_bytes(1_100)
    )


times = st.none() | st.integers(1, 5)
fetches = st.lists(
    st.tuples(st.integers(0, 11), st.booleans(), times, st.integers(0, 3)), max_size=14
)


@settings(max_examples=500, deadline=None, database=None)
@given(fetches, times, st.booleans())
def test_revisions_match_in_order_processing_for_any_batching(
    events, known_time, keep_null_times
):
    """Each simulated day has four fetch times, half a lookup window apart. The final batch redelivers every row."""
    rows = [
        dict(
            kind="lookup" if is_lookup and keep_null_times else "answer",
            player_id=1,
            response_id=n,
            clan_id=n,
        )
        | dict(
            fetched_at=slot * LOOKUP_WINDOW_SECONDS // 2,
            collected_date=slot // 4,
            last_battle_time=time,
            batch=batch,
        )
        for n, (slot, is_lookup, time, batch) in enumerate(events)
    ]
    sorted_rows = sorted(rows, key=lambda row: row["fetched_at"])
    expected = {1: "stored"}
    high_water_mark = known_time
    for row in sorted_rows:
        time = row["last_battle_time"]
        if row["kind"] == "answer" and (
            high_water_mark is None
            or (time > high_water_mark if time else keep_null_times)
        ):
            in_window = [
                other
                for other in sorted_rows
                if abs(other["fetched_at"] - row["fetched_at"]) <= LOOKUP_WINDOW_SECONDS
            ]
            clan_ids = [
                None,
                *(other["clan_id"] for other in in_window if other["kind"] == "lookup"),
            ]
            expected[row["collected_date"]], high_water_mark = (
                row["response_id"],
                clan_ids[-1],
            ), time or high_water_mark

    history, state = {1: "stored"}, {}
    rows.append(
        dict(kind="opening", player_id=1, known_time=known_time, newest_date=1, batch=0)
    )
    for batch in range(5):
        for change in list(
            revise_slots(
                keep_null_times,
                state,
                (dict(r) for r in rows if batch in (r["batch"], 4)),
            )
        ):
            collected_date = change["collected_date"]
            action = change["action"]
            existing = history.pop(collected_date, None)
            assert existing in {"add": [None], "displace": [None, "stored"]}.get(
                action, [existing or "a winner"]
            )
            if action != "restore":
                history[collected_date] = (
                    existing[0] if action == "relabel" else change["response_id"]
                ), change["clan_id"]
            elif collected_date == 1:
                history[collected_date] = "stored"
        state = json.loads(json.dumps(state))
    assert history == expected
