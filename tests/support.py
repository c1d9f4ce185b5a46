"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tankledger.functions.days import SECONDS_PER_DAY, midnight_epoch
from tankledger.parallel import run_concurrently
from tankledger.plans.defaults import RUN_DAY
from tankledger.schemas import INPUT_TABLES, PERIOD_DAYS, Table, daily_aggregates
from tankledger.sources.warehouse import Warehouse

TODAY = midnight_epoch(RUN_DAY)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def day(offset: int) -> int:
    """Return the epoch seconds at midnight `offset` days from the default run day."""
    return TODAY + offset * SECONDS_PER_DAY


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from row dictionaries, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write the input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        if not (path := folder / f"{table.name}.parquet").is_dir():
            pq.write_table(arrow_table(table, rows.get(table.name, [])), path)
    return str(folder)


def append_data_file(data_dir: Path, table: Table, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = (
        table_dir / f"landed-{(file_index := len(list(table_dir.iterdir())))}.parquet"
    )
    pq.write_table(arrow_table(table, rows), path)
    os.utime(path, (TODAY + file_index, TODAY + file_index))


def response(response_id: int, endpoint: str, fetched_at: int, data: dict) -> dict:
    """Build a successful API response row whose requested IDs are the keys of `data`."""
    body = json.dumps({"status": "ok", "data": data})
    return dict(
        response_id=response_id,
        endpoint=endpoint,
        requested_ids=list(data),
        fetched_at=fetched_at,
        body=body,
    )


def collect_cycle_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Collect every table used by the daily cycle, with rows as strings so that NaNs compare equal."""
    tables = [*INPUT_TABLES, *daily_aggregates(PERIOD_DAYS)]
    results = run_concurrently(
        warehouse.spark, *[warehouse.read(table).collect for table in tables]
    )
    return {table.name: sorted(map(repr, rows)) for table, rows in zip(tables, results)}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def run_with_injected_failures(monkeypatch, job: Callable[[], DataFrame]) -> DataFrame:
    """Fail the job once after its first write to each table and once before each note write, retrying each time."""
    failure_points = set()

    def inject_failure(method: Callable) -> Callable:
        def wrapper(warehouse, target, *args, **kwargs):
            failure_point = warehouse.root, (
                target.name if isinstance(target, Table) else f"{target}{args}"
            )
            if isinstance(target, Table) or failure_point in failure_points:
                method(warehouse, target, *args, **kwargs)
            if failure_point not in failure_points:
                failure_points.add(failure_point)
                raise InjectedFailure

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("replace", "append", "write_note"):
            patch.setattr(Warehouse, name, inject_failure(getattr(Warehouse, name)))
        while True:
            with suppress(InjectedFailure):
                result_df = job()
                assert len(failure_points) > 1
                return result_df


def data_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("part-*.parquet")}


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=_row_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding errors cannot misalign the compared rows."""
    exact_values = tuple(
        (value is None, value) for value in row if not isinstance(value, float)
    )
    return tuple(
        (is_null, type(value).__name__, value) for is_null, value in exact_values
    ), repr(row)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of running `sql` in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    columns = [column.to_pylist() for column in result_df.toArrow().columns]
    assert_same_rows(zip(*columns), expected.fetchall(), tolerance)
