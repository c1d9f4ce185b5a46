"""Change records as full rows with a `sign`: 1 for an insert and -1 for a delete. An update is one of each.

Rows are compared exactly. Comparisons are null-safe, and NaN equals NaN.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that net to zero."""
    columns = [name for name in changes.columns if name != "sign"]
    return (
        changes.groupBy(columns).agg(expr("int(sum(sign)) AS sign")).filter("sign != 0")
    )


def compute_signed_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed changes that transform `before` into `after`."""
    return compute_net_changes(
        before.withColumn("sign", lit(-1)).unionByName(after.withColumn("sign", lit(1)))
    )


def replay_change_feed(change_feed: DataFrame, keys: list[str]) -> DataFrame:
    """Rebuild a table from a sequenced change feed. The latest change per key wins, so duplicates have no effect."""
    row_struct = struct(
        [name for name in change_feed.columns if name not in ("change", "sign")]
    ).alias("row")
    latest_changes = change_feed.groupBy(keys).agg(
        F.max(struct("change", "sign", row_struct)).alias("latest")
    )
    return latest_changes.filter("latest.sign > 0").select("latest.row.*")


def build_retractions(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Return an opposite-sign row for each published change that is not reflected in the stored table."""
    row = struct(stored.columns)
    joined = compute_net_changes(published).join(
        stored.select(row.alias("found")), row == col("found"), "left"
    )
    return joined.filter("(sign > 0) = (found IS NULL)").selectExpr(
        *stored.columns, "-sign AS sign"
    )
