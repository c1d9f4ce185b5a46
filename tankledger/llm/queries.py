"""Commands that run the corpus operators on a directory of tables, with default parameters and compact output.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`conversations` (conv_id, turn, role, text) and `warc_records` (record), each stored as `<name>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tankledger.llm import (
    backoff,
    chat,
    collocations,
    credentials,
    decontamination,
    licenses,
    mixing,
    periodic,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from tankledger.llm.frames import read_corpus_table

HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
# License names whose exact matches are counted separately from fuzzy matches.
PLAIN_NAMES = ("gnu general public license", "apache license", "cc by", "mit license")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. Labels for 20% of ids are held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels.filter(f"NOT {HELD_OUT}"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "sentences",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules after its source's boilerplate lines are removed."""
    return quality.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text")


def backoff_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with an n-gram backoff model built from all other documents."""
    return backoff.score_backoff(
        read_corpus_table(spark, data_dir, "documents"), order=order
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans used to compute the loss."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the longest match for each."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions: exact matches of the four `PLAIN_NAMES`, and all fuzzy matches.

    The score is the fraction of unedited characters in the best match, or 0 if there is no match.
    """

    def labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    exact_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*PLAIN_NAMES),
    )
    return scanned.withColumn("exact", exact_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(exact)) AS n_base",
        "array_min(exact.word) AS first_word",
        "array_max(exact.word) AS last_word",
        f"{labels_expr('exact')} AS base_labels",
        f"{labels_expr('matches')} AS labels",
        "coalesce(array_max(transform(matches, match -> 1 - match.edits / length(match.phrase))), 0) AS score",
        "matches",
    )


def _summarize_spans(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Serialize each row's `spans`, and add a digest and per-kind counts of those marked `certain`."""

    def spans_expr(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    return detections.selectExpr(
        "*", "filter(spans, span -> span.certain) AS certain"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({spans_expr('certain')}, 256) AS base_sha256",
        f"{spans_expr('spans')} AS spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _summarize_spans(
        pii.find_pii(docs, pii.train_pii(docs)), ("email", "ip", "card", "phone")
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's password, key and token spans, with counts and a digest of the fixed-format matches.

    Other values are reported if they are hard to guess given the corpus's common words.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = credentials.scan_secrets(docs, credentials.common_words(docs))
    return _summarize_spans(
        detections, [rule.kind for rule in credentials.FORMAT_RULES]
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Return each document's periodic runs, and its text with each run collapsed to a single occurrence."""
    return periodic.find_periodic_runs(
        read_corpus_table(spark, data_dir, "documents"), min_length
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = 4,
    min_count: int = 30,
    top: int = 2000,
) -> DataFrame:
    """Return the top collocations per language: frequent phrases whose parts most rarely occur separately."""
    counts = collocations.frequent_phrases(
        read_corpus_table(spark, data_dir, "documents"), max_words, min_count
    )
    return collocations.rank_collocations(counts, top)


def resolved_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified WARC revisit record to the headers and payload it represents."""
    return warc.resolve_revisits(
        warc.parse_records(read_corpus_table(spark, data_dir, "warc_records"))
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample, repeat and order training documents to produce a more balanced mix of sources."""
    mixed = mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        budget,
        target_entropy,
        max_epochs,
        seed=seed,
    )
    return mixed.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "position"
    )
