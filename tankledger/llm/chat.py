"""Format conversations as training texts with a loss mask, in a format that can be parsed back losslessly.

Rendering is vectorized per batch: offsets are computed from the segment lengths, and every marker, role and text is
scattered into a single buffer, which backs the output column without a copy.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
)

from tankledger.llm import arrays
from tankledger.llm.frames import (
    batch_udf,
    map_batches,
    sanitize_text,
    with_preceding_aggregate,
)
from tankledger.operators.joins import skew_join

_FORMATTED_SCHEMA = "n_turns bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text, `closing`.

    The control strings are the three markers stripped of surrounding whitespace. Roles and texts are escaped by
    doubling backslashes and inserting a backslash after the first character of each control string, so that a
    tokenizer cannot mistake content for a marker.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        has_prefix_conflict = any(
            a.startswith(b) for a, b in itertools.permutations(self.controls, 2)
        )
        if has_prefix_conflict or any(
            len(text) < 2 or text[0] == "\\" or reserved_chars & set(text[1:])
            for text in self.controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and no way to overlap."
            )

    @property
    def controls(self) -> list[str]:
        return [
            marker.strip() for marker in (self.opening, self.separator, self.closing)
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one unescaped (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def _render_conversations(
    template: ChatTemplate, loss_roles: Sequence[str], conversations: pa.Array
) -> pa.Array:
    turns = conversations.flatten()
    turn_bounds = arrays.lengths_to_offsets(
        pc.list_value_length(conversations).to_numpy()
    )
    roles, texts = (
        template.escape(pc.struct_field(turns, name)) for name in ("role", "text")
    )
    repeat_marker = partial(pa.repeat, size=len(turns))
    columns = [
        repeat_marker(template.opening),
        roles,
        repeat_marker(template.separator),
        texts,
        repeat_marker(template.closing),
    ]
    segments = [arrays.unpack_strings(column) for column in columns]
    text_column = 3

    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    segment_offsets = arrays.lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)
    output = np.frombuffer(pa.allocate_buffer(segment_offsets[-1]), np.uint8)
    for column, (data, offsets) in enumerate(segments):
        output[
            np.repeat(starts[:, column] - offsets[:-1], lengths[:, column])
            + np.arange(len(data))
        ] = data

    row_offsets = segment_offsets[turn_bounds * len(columns)]
    loss_turns = np.flatnonzero(
        pc.is_in(pc.struct_field(turns, "role"), pa.array(loss_roles, pa.string()))
    )
    row_starts = row_offsets[arrays.owners(turn_bounds)[loss_turns]]
    spans = np.stack(
        [
            row_starts,
            starts[loss_turns, text_column],
            starts[loss_turns, text_column + 1],
        ]
    )
    row_start, start, end = arrays.code_point_offsets(output, spans)
    return arrays.build_struct_array(
        n_turns=np.diff(turn_bounds),
        formatted=arrays.pack_strings(output, row_offsets, pa.string()),
        loss_spans=arrays.build_struct_lists(
            np.searchsorted(loss_turns, turn_bounds),
            start=start - row_start,
            end=end - row_start,
        ),
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Format (`turn`, `role`, `text`) rows by `conv_id`, returning `part`, `n_turns`, `formatted` and `loss_spans`.

    Loss spans cover the escaped texts of `loss_roles`, as end-exclusive code point offsets. Each output row holds the
    next `max_turns` turns of its conversation, counted by position rather than turn number, or fewer where that keeps
    turns with the same number together. Concatenating the rows in `part` order gives the full conversation. `part` is
    null if the conversation fits in one row.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept. Null IDs form one conversation. Other columns are ignored.
    """
    df = turns.select(
        struct("conv_id").alias("key"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    df = df.withColumn("moment", expr("struct(turn IS NULL AS is_null, turn)"))
    oversized_keys = (
        df.groupBy("key").count().filter(col("count") > max_turns).select("key")
    )
    # Rank the turns of long conversations without their texts, so that the texts are shuffled only once.
    turn_counts = (
        skew_join(df.select("key", "moment"), oversized_keys, ["key"], ["moment"])
        .groupBy("key", "moment")
        .count()
    )
    turn_bucket = expr(f"coalesce(shiftright(bigint(moment.turn), 16), {2**63 - 1})")
    ranked = with_preceding_aggregate(
        turn_counts, F.sum, "count", ["key"], turn_bucket, ["moment"]
    )
    chunk_expr = f"(coalesce(before_section, 0) + coalesce(in_section, 0)) DIV {max_turns} AS stretch"
    df = skew_join(
        df,
        ranked.selectExpr("key", "moment", chunk_expr),
        ["key", "moment"],
        ["text"],
        "left",
    )
    turn_window = Window.partitionBy("key", "stretch").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    grouped = (
        df.withColumn("place", row_number().over(turn_window) - 1)
        .groupBy("key", "stretch", expr(f"place DIV {max_turns} AS piece"))
        .agg(sort_array(collect_list(struct("place", "role", "text"))).alias("turns"))
    )
    render_udf = batch_udf(
        partial(_render_conversations, template, loss_roles), _FORMATTED_SCHEMA
    )
    part = expr("if(stretch IS NULL, NULL, struct(stretch, piece)) AS part")
    return grouped.select(
        "key.conv_id", part, render_udf("turns").alias("chat")
    ).select("conv_id", "part", "chat.*")


def _digest_conversation(template: ChatTemplate, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        parsed = template.parse(formatted)
        loss_text = "".join(
            template.unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return dict(
        n_turns=n_turns,
        turns_sha256=turns_hash.hexdigest(),
        loss_chars=loss_chars,
        loss_sha256=loss_hash.hexdigest(),
        formatted_chars=formatted_chars,
    )


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the output of `format_chats`, so it can be validated against the source without moving the texts.

    For each `conv_id`, returns `n_turns`, `turns_sha256` over every newline-terminated role and text, `loss_chars` and
    `loss_sha256` over the unescaped text in the loss spans, and `formatted_chars`. Hashing is sequential, so the parts
    of a long conversation stream through one task in order; nothing else is shuffled.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            (conv_id, _digest_conversation(template, rows)) for conv_id, rows in groups
        )
        while chunk := list(itertools.islice(digests, 1000)):
            ids, values = zip(*chunk)
            yield pa.RecordBatch.from_pylist(values).add_column(
                0, "conv_id", pa.array(ids, pa.int64())
            )

    formatted = formatted.withColumn("conv_id", col("conv_id").cast("bigint"))
    multi_part = (
        formatted.filter("part IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part = formatted.filter("part IS NULL")
    schema = f"conv_id bigint, {_DIGEST_SCHEMA}"
    return map_batches(single_part, digest_batches, schema).union(
        map_batches(multi_part, digest_batches, schema)
    )
