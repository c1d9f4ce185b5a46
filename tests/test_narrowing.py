"""Prefiltering by a set of join keys never drops a matching row, regardless of the number of keys."""

import pytest

from tankledger.operators.joins import narrowed


@pytest.mark.parametrize(
    ("key_count", "most_kept"), [(100, 100), (400, 2_000), (7_000, 20_000)]
)
def test_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, monkeypatch, key_count, most_kept
):
    monkeypatch.setattr("tankledger.operators.joins.BROADCAST_ROWS", 100)
    df = spark.range(20_000).selectExpr(
        "id DIV 7 AS player_id", "id % 7 AS tank_id", "id"
    )
    keys_df = spark.range(key_count).selectExpr(
        "id DIV 7 AS player_id", "int(id % 7) AS tank_id"
    )
    retained_ids = sorted(row.id for row in narrowed(df, keys_df, key_count).collect())
    assert (
        retained_ids[:key_count] == list(range(key_count))
        and len(retained_ids) <= most_kept
    )
