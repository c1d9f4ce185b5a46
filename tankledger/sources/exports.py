"""Export reports for downstream tools. Each export uses a new directory and never overwrites an earlier one."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tankledger.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Format options that preserve quotes, commas, line breaks and leading or trailing whitespace on a round trip.
FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def new_report_path(spark: SparkSession, out_dir: str | None, report_name: str) -> str:
    """Return a new timestamped report path under `out_dir`, defaulting to the scratch directory."""
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{str(out_dir or new_scratch_path(spark)).rstrip('/')}/{report_name}_{timestamp}"


def _get_format_options(file_format: str) -> dict:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}."
        )
    return FORMATS[file_format]


def dataset_reader(
    spark: SparkSession, file_format: str, multiline: bool = True
) -> DataFrameReader:
    """Return a reader for `export_dataset` output. Its CSV dialect also matches typical database dumps.

    With `multiline` enabled, CSV files are not splittable, so each file is read by a single task.
    """
    options = _get_format_options(file_format) | (
        {} if multiline else {"multiLine": False}
    )
    # Unquoted empty CSV fields are always null. Overriding `nullValue` lets a quoted "" be read as an empty string.
    return spark.read.format(file_format).options(**options, nullValue="\0")


def export_dataset(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to a new path, preserving column order, and return the data read back from that path."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(path)
    log.info("exported %s", path)
    return dataset_reader(df.sparkSession, file_format).schema(df.schema).load(path)


def export_single_dataset_report(
    df: DataFrame, out_dir: str | None, report_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Export a single-dataset report and return the data read back from the export."""
    return export_dataset(
        df, new_report_path(df.sparkSession, out_dir, report_name), file_format
    )
