"""Build a training mixture from a table of raw documents in five stages.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve the input
schema. Null ids, null or empty texts and duplicate rows are handled by each stage's operator; texts with no words are
deduplicated to a single row, which the mixture does not use. Texts are never truncated, deduplication keeps the
smallest id in each group, and empty input produces empty output. Extra columns pass through, except that mixing
overwrites any named `n_tokens`, `source_weight`, `epoch` or `position`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tankledger.llm.decontamination import drop_contaminated
from tankledger.llm.frames import read_corpus_table
from tankledger.llm.mixing import mix_sources
from tankledger.llm.pii import redact_pii, train_pii
from tankledger.llm.queries import HELD_OUT
from tankledger.llm.simhash import drop_near_duplicates
from tankledger.llm.toxicity import drop_toxic, train_toxicity
from tankledger.sources.scratch import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the model that `toxicity_scores` evaluates, trained on the labels in `sf_dir`."""
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs, train_toxicity(labelled_docs, labels.filter(f"NOT {HELD_OUT}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No documents are dropped."""
    redacted = redact_pii(docs, train_pii(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to balance the sources at the same total token count. Returns one row per document occurrence."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
