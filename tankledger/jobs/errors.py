"""Write invalid input to the error log so that it never fails a job."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tankledger.jobs.compaction import compact_if_fragmented
from tankledger.operators.joins import union_all
from tankledger.parallel import run_concurrently
from tankledger.schemas import ERROR_LOG, LONG
from tankledger.sources.exports import export_single_dataset_report
from tankledger.sources.responses import ResponseDecoder, get_failed_responses
from tankledger.sources.scratch import checkpoint_with_metrics
from tankledger.sources.warehouse import Warehouse

# Appended rows also record their source `response_id`, which keeps logging idempotent when a step is rerun.
# Older rows have no id, and readers that use the log's six-column schema do not see it.
ERROR_LOG_WITH_RESPONSE_ID = replace(
    ERROR_LOG, types={**ERROR_LOG.types, "response_id": LONG}
)


def _find_unlogged_errors(
    warehouse: Warehouse, errors_df: DataFrame
) -> tuple[int, DataFrame | None]:
    """Return the total error count and the errors not yet logged (None if there are no new errors)."""
    (errors_df, error_count, min_time, max_time), _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_with_metrics(
            errors_df, "count(*)", "min(logged_at)", "max(logged_at)"
        ),
        lambda: warehouse.load(ERROR_LOG_WITH_RESPONSE_ID),
    )
    if not error_count:
        return 0, None
    # The log's files are sorted by time, so predicate pushdown skips pages outside the errors' time range.
    logged_df = warehouse.read(ERROR_LOG_WITH_RESPONSE_ID).filter(
        f"logged_at BETWEEN {min_time} AND {max_time}"
    )
    unlogged_df = errors_df.join(logged_df, ["response_id", "ids"], "left_anti")
    unlogged_df, unlogged_count = checkpoint_with_metrics(unlogged_df, "count(*)")
    return error_count, unlogged_df if unlogged_count else None


def log_error_rows(warehouse: Warehouse, errors_df: DataFrame) -> int:
    """Append errors that are not yet logged, compact the log if needed, and return the distinct input count."""
    error_count, unlogged_df = _find_unlogged_errors(warehouse, errors_df.distinct())
    if unlogged_df is not None:
        warehouse.append(ERROR_LOG_WITH_RESPONSE_ID, unlogged_df)
        compact_if_fragmented(warehouse, ERROR_LOG_WITH_RESPONSE_ID)
    return error_count


def log_response_errors(
    warehouse: Warehouse, decoder: ResponseDecoder, *endpoints: str
) -> int:
    """Idempotently log the endpoints' failed responses and rejected entries, and return their count."""
    return log_error_rows(warehouse, union_all(map(decoder.problems, endpoints)))


def log_and_export_failures(
    warehouse: Warehouse, responses: DataFrame, file_format: str = "csv"
) -> int:
    """Export and log failed responses that are not yet logged, and return the count of all failed responses."""
    error_count, unlogged_df = _find_unlogged_errors(
        warehouse, get_failed_responses(responses)
    )
    if unlogged_df is not None:
        # Export first: once the rows are logged, a retry no longer treats them as new.
        export_single_dataset_report(
            unlogged_df.select(ERROR_LOG.columns),
            f"{warehouse.root}/reports",
            "new_errors",
            file_format,
        )
        warehouse.append(ERROR_LOG_WITH_RESPONSE_ID, unlogged_df)
    return error_count
