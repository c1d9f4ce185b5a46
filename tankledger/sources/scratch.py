"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tankledger-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for output with no explicit destination."""
    return f"{_get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, for results that are reused or built iteratively."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: str, only: str | None = None
) -> tuple:
    """Checkpoint `df` and return `(df, *metrics)`, computing the SQL `aggregates` in the same pass.

    The optional `only` predicate filters the checkpointed rows; the metrics still cover all input rows.
    """
    observation = Observation()
    df = df.observe(
        observation, *[expr(f"{sql} AS value_{i}") for i, sql in enumerate(aggregates)]
    )
    df = checkpoint(df.filter(only) if only else df)
    return df, *(observation.get[f"value_{i}"] for i in range(len(aggregates)))


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage with a Parquet round trip, which unlike a checkpoint also resets Spark's size estimate.

    Joins multiply size estimates, so in iterative self-joins they quickly grow too large for the planner to handle.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
