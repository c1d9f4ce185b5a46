"""Top-N queries and exact ranking that avoid shuffling an entire group into a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tankledger.operators.joins import skew_join

# Bands are log-scale buckets: values in the same band have a relative difference of up to about 1/4096.
_BAND_RESOLUTION = 4096


def top_rows(df: DataFrame, order_by: list[Column], count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `position`. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], count: int
) -> DataFrame:
    """Return the top `count` rows of each group with a 1-based `position`.

    Spark also applies limits of up to 1,000 before the shuffle, so skewed groups are trimmed on the map side.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {count}")


def with_rank_counts(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Add `above`, the number of rows in the group with a strictly greater value, and `peers`, the group size.

    Rows with a null value are not counted and get nulls. Ties are aggregated first. The distinct values are then
    bucketed into narrow bands and counted in parallel, so only a group's band totals go to a single partition.
    `df` is read more than once, so checkpoint it if it is expensive to compute.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr("count(*) AS ties"))
        .withColumn(
            "band",
            expr(
                f"floor(sign({value_col}) * log1p(abs({value_col})) * {_BAND_RESOLUTION})"
            ),
        )
    )
    cross_band_window = Window.partitionBy(*group_cols).orderBy(desc("band"))
    group_window = cross_band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = (
        value_counts.groupBy(*group_cols, "band")
        .agg(expr("sum(ties) AS size"))
        .withColumn("offset", F.sum("size").over(cross_band_window) - col("size"))
        .withColumn("peers", F.sum("size").over(group_window))
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(desc(value_col))
    above = col("offset") + F.sum("ties").over(band_window) - col("ties")
    ranks = value_counts.join(bands, [*group_cols, "band"]).select(
        *group_cols, value_col, above.alias("above"), "peers"
    )
    return skew_join(df, ranks, [*group_cols, value_col], df.columns, "left")
