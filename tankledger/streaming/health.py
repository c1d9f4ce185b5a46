"""Monitor API health by counting responses and failures per endpoint in tumbling windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from tankledger.functions.days import utc_day_start, floor_to_interval
from tankledger.schemas import DOUBLE, LONG, STRING, Table, long_columns
from tankledger.sources.responses import parse_envelopes
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.streaming.batches import StreamingJob

WINDOW_SECONDS = 600

API_HEALTH = Table(
    "api_health",
    {
        "window_start": LONG,
        "endpoint": STRING,
        **long_columns(
            ["responses", "ok_responses", "api_errors", "malformed", "ids_requested"]
        ),
        "failure_rate": DOUBLE,
        "fetch_day": LONG,
    },
    key=["window_start", "endpoint"],
    partition="fetch_day",
)
_SEEN_RESPONSES = Table(
    "seen_responses",
    {
        **long_columns(["fetch_day", "window_start", "response_id", "ids_requested"]),
        "endpoint": STRING,
        "status": STRING,
    },
    key=["response_id"],
    partition="fetch_day",
)


def track_api_health(responses_df: DataFrame, stream: StreamingJob) -> None:
    """Update `API_HEALTH`, counting each response once in its event-time window, however late it arrives.

    A watermark would drop late data, and without one the state store would retain response IDs indefinitely. Instead,
    response summaries are stored partitioned by fetch day, and each batch re-aggregates only the affected days.
    Deduplicating before counting handles both redeliveries, which keep their original fetch time, and retried batches.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df, affected_days = checkpoint_with_metrics(
            batch_df.distinct(), "collect_set(fetch_day)"
        )
        stream.store.append(_SEEN_RESPONSES, deduplicated_df)
        metrics_df = (
            stream.store.read(_SEEN_RESPONSES, affected_days)
            .distinct()
            .groupBy("fetch_day", "window_start", "endpoint")
            .agg(
                expr("count(*) AS responses"),
                expr("count_if(status = 'ok') AS ok_responses"),
                expr("count_if(status = 'api_error') AS api_errors"),
                expr("count_if(status = 'malformed') AS malformed"),
                expr("sum(ids_requested) AS ids_requested"),
                expr("count_if(status != 'ok') / count(*) AS failure_rate"),
            )
        )
        stream.warehouse.replace(API_HEALTH, metrics_df, affected_days)

    summaries_df = parse_envelopes(responses_df).withColumns(
        {
            "fetch_day": utc_day_start("fetched_at"),
            "window_start": floor_to_interval("fetched_at", WINDOW_SECONDS),
            "ids_requested": size("requested_ids"),
        }
    )
    stream.run(summaries_df.drop("requested_ids", "error"), process_batch)
