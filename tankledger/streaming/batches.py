"""Process streams in micro-batches whose cost depends on batch size rather than on accumulated history.

Per-key state is kept in Spark's state store, and each batch looks up only the keys it contains. There is no
watermark, so late data is never dropped. If a job stops mid-batch, Spark replays the batch from the previous
state, so every batch handler must be idempotent.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, struct, to_json
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from tankledger.functions.days import day_partition_filter
from tankledger.operators.joins import union_all
from tankledger.schemas import Table
from tankledger.sources.tables import stream_table
from tankledger.sources.warehouse import Warehouse

STREAMS_DIR = "_streams"

StateUpdateFunc = Callable[[dict, Iterator[dict]], Iterable[dict]]


def apply_stateful_update(
    streams: Iterable[DataFrame],
    key: str,
    update_func: StateUpdateFunc,
    output_schema: StructType | str,
) -> DataFrame:
    """Union the streams, call `update_func` with each key's state and new rows, and return the rows it yields.

    Rows are passed as an unordered iterator of dicts with null fields omitted. State starts as an empty dict and is
    mutated in place. Rows and state are serialized as JSON because pandas loses bigint precision in columns with nulls.
    """

    def update_group(
        _: tuple, chunks: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = json.loads(group_state.get[0]) if group_state.exists else {}
        output_rows = list(
            update_func(
                state,
                (
                    row
                    for chunk in chunks
                    for row in json.loads(f"[{','.join(chunk['row'])}]")
                ),
            )
        )
        if state:
            group_state.update((json.dumps(state, separators=(",", ":")),))
        elif group_state.exists:
            group_state.remove()
        if output_rows:
            yield pd.DataFrame({"rows": [json.dumps(output_rows)]})

    serialized_df = union_all(
        df.select(key, to_json(struct("*")).alias("row")) for df in streams
    )
    updated_df = serialized_df.groupBy(key).applyInPandasWithState(
        update_group, "rows string", "state string", "append", "NoTimeout"
    )
    output_schema = (
        output_schema if isinstance(output_schema, str) else output_schema.toDDL()
    )
    return updated_df.select(
        inline(from_json("rows", f"array<struct<{output_schema}>>"))
    )


@dataclass(frozen=True)
class StreamingJob:
    """A job that writes to a warehouse, storing its checkpoint, state and internal tables under `_streams/<name>`.

    By default, it processes all new input and stops. Setting `every_seconds` keeps it running at that trigger interval,
    which avoids reloading state. Jobs that produce their own input do so in `top_up`, called at the same interval.
    """

    warehouse: Warehouse
    name: str
    every_seconds: int | None = None
    top_up: Callable[[], object] | None = None

    @cached_property
    def store(self) -> Warehouse:
        return Warehouse(
            self.warehouse.spark, f"{self.warehouse.root}/{STREAMS_DIR}/{self.name}"
        )

    def seeds(self, table: Table, build_rows: Callable[[], DataFrame]) -> DataFrame:
        """Return a stream of initial state rows, which are built once and all delivered in the first batch."""
        if not self.store.has(table):
            self.store.create(table, build_rows(), balanced=False)
        return stream_table(self.warehouse.spark, self.store.root, table)

    def run(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Run the streaming query, passing each micro-batch and its ID to `process_batch`."""
        trigger_options = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.store.root}/checkpoint"
        ).trigger(**trigger_options)
        query = writer.outputMode(output_mode).foreachBatch(process_batch).start()
        try:
            while (
                self.every_seconds
                and self.top_up
                and not query.awaitTermination(self.every_seconds)
            ):
                self.top_up()
            query.awaitTermination()
        finally:
            query.stop()

    def take_note_of(self, table: Table, days: Collection[int] | None = None) -> None:
        """Record current fingerprints to mark the table, or the given days, as in sync with the streaming state."""
        saved_fingerprints = self.store.note(table.name) or {}
        self.store.write_note(
            table.name, saved_fingerprints | self.warehouse.fingerprints(table, days)
        )

    def revise(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        days: list[int],
        conflict_days: list[int],
    ) -> None:
        """Delete and insert rows like `Warehouse.splice`, appending instead of rewriting where possible.

        According to the state, only `conflict_days` can contain rows to delete, so other days are appended to without
        being read. Days modified by another job or a failed attempt are always rewritten, as the state may be stale.
        """
        saved_fingerprints = self.store.note(table.name) or {}
        current_fingerprints = self.warehouse.fingerprints(table, days)
        synced_days = {
            day
            for day in days
            if current_fingerprints.get(str(day)) == saved_fingerprints.get(str(day))
        }
        if append_days := synced_days.difference(conflict_days):
            self.warehouse.append(
                table,
                inserts_df.where(
                    day_partition_filter(table.partition, append_days)
                ).hint("rebalance"),
            )
        if rewrite_days := sorted(set(days) - append_days):
            self.warehouse.splice(
                table,
                deletes_df,
                inserts_df.where(day_partition_filter(table.partition, rewrite_days)),
                rewrite_days,
            )
        if synced_days:
            self.take_note_of(table, synced_days)
