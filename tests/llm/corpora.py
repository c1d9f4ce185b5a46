"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block component count document draw end epoch fingerprint first found host key line number outcome owner part pool
    position row score seed shard size spans tokens toxic url words _salt
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "Two words",
    "ÉCOLE école 😀 \x00 — “ß” 中文",
    "a a a a a\na a\n\n",
]


def prose(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate random alphabetic words, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        str(rng.randrange(vocabulary)).translate(
            str.maketrans("0123456789", "abdeikmoru")
        )
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).rstrip()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding columns that collide with operator internals."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    return add_conflicting_columns(
        table(spark, padded_rows, "doc_id bigint, text string, source string")
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).cache()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a null ID, a duplicate row and an ID with two different texts."""
    duplicate_row = (first_id + 100, prose(9001, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, prose(9002, 60)),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], prose(9003, 60)),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
