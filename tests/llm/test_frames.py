"""Test that Arrow functions receive size-limited batches without depending on or modifying the session config."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tankledger.llm.frames import batch_udf, map_batches

LONG, LIMIT = 5 << 20, 4 << 20
LENGTHS = [LONG if n == 70 else None if n % 50 == 0 else 1000 * n for n in range(200)]


@pytest.fixture
def texts(spark):
    length_expr = (
        f"CASE WHEN id = 70 THEN {LONG} WHEN id % 50 > 0 THEN 1000 * int(id) END"
    )
    original_conf = spark.conf.getAll
    yield spark.range(len(LENGTHS), numPartitions=1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    assert spark.conf.getAll == original_conf


def assert_complete_and_bounded(rows):
    assert [row.length for row in rows] == LENGTHS
    assert all(row.held <= LIMIT for row in rows if row.length != LONG)


def test_batch_udf_limits_batch_size(texts):
    def measure_sizes(column):
        batch_bytes = pa.array([column.nbytes] * len(column))
        return pa.StructArray.from_arrays(
            [pc.binary_length(column), batch_bytes], ["length", "held"]
        )

    sizes_col = batch_udf(measure_sizes, "length bigint, held bigint")("text").alias(
        "measured"
    )
    assert_complete_and_bounded(texts.select(sizes_col).select("measured.*").collect())


def test_map_batches_limits_batch_size(texts):
    def measure_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                [pc.binary_length(batch["text"]), [batch.nbytes] * len(batch)],
                ["length", "held"],
            )

    assert_complete_and_bounded(
        map_batches(texts, measure_sizes, "length int, held bigint").collect()
    )
