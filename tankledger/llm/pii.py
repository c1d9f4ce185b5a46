"""Detect and redact PII without labelled examples, using weak supervision (Ratner et al., 2016).

The labelers vote on every candidate span in the corpus. Each labeler's reliability is estimated from their agreements
and conflicts and used to convert the votes into soft labels, which train a span classifier. Spans with identical
evidence are interchangeable, so Spark aggregates them into counts and training needs only that small table.

When all labelers abstain, the classifier falls back to the span's lexical features. This lexical model is trained on
a bounded sample of the weakly labelled spans.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, inline, lit, pmod, xxhash64

from tankledger.llm.frames import batch_udf, sanitize_text
from tankledger.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    Evidence,
    find_candidates,
)
from tankledger.llm.pii_wording import (
    BACKGROUND_WEIGHT,
    fit_lexical_model,
    logistic,
    score_lexical_features,
    wording,
)
from tankledger.sources.scratch import materialize_to_parquet

# Each labeler's prior reliability, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = dict(layout=0.8, validity=0.9, gazetteer=0.8, context=0.8)
PRIOR_VOTES = 20

_SPAN_FIELDS = dict(
    kind=pa.string(),
    start=pa.int64(),
    end=pa.int64(),
    certain=pa.bool_(),
    score=pa.float64(),
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean, score: double>>"
_EXAMPLE_FIELDS = dict(
    evidence=pa.list_(pa.int8()), wording=pa.list_(pa.int32()), count=pa.int64()
)
_EXAMPLES_SCHEMA = (
    "array<struct<evidence: array<tinyint>, wording: array<int>, count: bigint>>"
)
_VOTE_INDICES = [Evidence._fields.index(labeler) for labeler in LABELERS]


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's estimated accuracy, and the span classifier's weights for evidence and lexical features."""

    reliability: dict[str, float]
    weights: list[float]
    wording: dict[int, float]

    def scores(self, spans: list[tuple[str, Candidate]]) -> list[float]:
        """Return the PII probability for each (text, span) pair."""
        vote_scores = logistic(
            _build_features(_evidence_matrix([span.evidence for _, span in spans]))
            @ self.weights
        ).tolist()
        return [
            (
                score
                if any(span.evidence.votes)
                else score_lexical_features(self.wording, wording(text, span))
            )
            for (text, span), score in zip(spans, vote_scores)
        ]


def _evidence_matrix(evidence: list) -> np.ndarray:
    return np.array(evidence, np.int64).reshape(-1, len(Evidence._fields))


def _build_features(evidence: np.ndarray) -> np.ndarray:
    """Build the intercept, positive-vote flag, vote and shape features, with one shared copy and one per PII kind."""
    has_positive_vote = (evidence[:, _VOTE_INDICES] > 0).any(axis=1)
    shared_features = np.column_stack(
        [np.ones(len(evidence)), has_positive_vote, evidence[:, 1:]]
    )
    return np.hstack(
        [
            shared_features,
            *(
                shared_features * (evidence[:, :1] == kind)
                for kind in range(len(KINDS))
            ),
        ]
    )


def soft_labels(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming the labelers are independent."""
    return logistic(votes @ np.log(reliability / (1 - reliability)))


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray, n_iter: int = 500
) -> np.ndarray:
    """Estimate labeler reliability by expectation-maximisation, alternating soft-label and reliability updates.

    Spans with a single vote are uninformative and are ignored. Estimates are clipped so that no labeler is treated as
    worse than chance or as perfectly accurate.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliability = prior
    for _ in range(n_iter):
        pii_probs = soft_labels(votes, reliability)
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        reliability = np.clip(
            (n_correct + PRIOR_VOTES * prior) / (counts @ np.abs(votes) + PRIOR_VOTES),
            0.5,
            0.999,
        )
    return reliability


def _fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.01,
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps. Counts are log-scaled so rare evidence still contributes."""
    weights = np.zeros(features.shape[1])
    sample_weights = np.log1p(counts)
    for _ in range(60):
        scores = logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (scores - labels)) + l2_penalty * weights
        )
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return weights


def _extract_examples(texts: pa.Array) -> pa.Array:
    def count_examples(text: str) -> list[tuple]:
        counts = Counter(
            (span.evidence, tuple(wording(text, span)))
            for span in find_candidates(text)
        )
        return [(*example, count) for example, count in counts.items()]

    return pa.array(
        map(count_examples, texts.to_pylist()), pa.list_(pa.struct(_EXAMPLE_FIELDS))
    )


def _train_lexical_model(
    examples_df: DataFrame,
    kind_counts: np.ndarray,
    reliability: np.ndarray,
    max_spans: int,
) -> dict[int, float]:
    """Train on a hash-based sample of distinct spans, stratified equally by kind so that rare kinds are represented."""
    sample_rates = (max_spans / len(KINDS) / np.maximum(kind_counts, 1)).tolist()
    hash_fraction = pmod(xxhash64("evidence", "wording"), lit(1 << 52)) / (1 << 52)
    sampled_df = examples_df.filter(
        hash_fraction < get(lit(sample_rates), col("evidence")[0].cast("int"))
    )
    sample = sampled_df.orderBy(hash_fraction).limit(max_spans).toArrow()
    votes = _evidence_matrix(sample["evidence"].to_pylist())[:, _VOTE_INDICES]
    pii_probs = soft_labels(votes, reliability)
    has_votes = votes.any(axis=1)
    return fit_lexical_model(
        sample["wording"].to_pylist(),
        pii_probs > 0.5,
        np.where(has_votes, 1, BACKGROUND_WEIGHT),
    )


def train_pii(docs: DataFrame, max_spans: int = 45_000) -> PiiModel:
    """Train a model on the candidate spans in the `text` of `docs`. If there are none, it detects only `certain` spans.

    Votes are aggregated over all spans, and the driver collects at most one count per kind, vote pattern and shape
    (under 6,000 rows). The lexical model is trained on at most `max_spans` distinct spans, so duplicates count once.
    """
    candidates_df = docs.select(
        inline(batch_udf(_extract_examples, _EXAMPLES_SCHEMA)(sanitize_text()))
    )
    examples_df = materialize_to_parquet(
        candidates_df.groupBy("evidence", "wording").agg(F.sum("count").alias("count"))
    )
    count_rows = sorted(
        examples_df.groupBy("evidence").agg(F.sum("count"), F.count("*")).collect()
    )
    evidence = _evidence_matrix([row[0] for row in count_rows])
    counts = np.array([row[1] for row in count_rows], np.float64)
    votes = evidence[:, _VOTE_INDICES]
    kind_counts = np.bincount(
        evidence[:, 0], [row[2] for row in count_rows], len(KINDS)
    )
    reliability = estimate_reliability(
        votes, counts, np.array([PRIOR_RELIABILITY[name] for name in LABELERS])
    )
    # Evidence with no positive vote is labelled 0, since it does not justify reporting a span.
    labels = soft_labels(votes, reliability) * (votes > 0).any(axis=1)
    return PiiModel(
        reliability=dict(zip(LABELERS, reliability.tolist())),
        weights=_fit_classifier(_build_features(evidence), labels, counts).tolist(),
        wording=_train_lexical_model(examples_df, kind_counts, reliability, max_spans),
    )


def _find_pii_spans(
    model: PiiModel, threshold: float, texts: list[str]
) -> list[list[tuple]]:
    candidates = [
        sorted(
            find_candidates(text),
            key=lambda span: (span.start, span.evidence.kind, span.end),
        )
        for text in texts
    ]
    scores = iter(
        model.scores(
            [(text, span) for text, spans in zip(texts, candidates) for span in spans]
        )
    )
    return [
        [
            (KINDS[evidence.kind].name, start, end, certain, score)
            for (start, end, certain, evidence), score in zip(spans, scores)
            if certain or score >= threshold
        ]
        for spans in candidates
    ]


def _scan_batch(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    return pa.array(
        _find_pii_spans(model, threshold, texts.to_pylist()),
        pa.list_(pa.struct(_SPAN_FIELDS)),
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_batch(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts that need no redaction."""
    texts = texts.to_pylist()
    texts_with_spans = zip(texts, _find_pii_spans(model, threshold, texts))
    return pa.array(
        [
            _mask_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its full text, sorted by start and then kind.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and the classifier's `score`. It is reported
    if the score is at least `threshold`, or if it is `certain`: a valid email address, IPv4 address, card number or
    international phone number in standard format. Spans of different kinds may overlap.

    Null text has no spans. Duplicate rows and null IDs are preserved, and other columns are ignored. No shuffle is
    required.
    """
    detect_udf = batch_udf(partial(_scan_batch, model, threshold), _SPANS_SCHEMA)
    return docs.select("doc_id", detect_udf(sanitize_text()).alias("spans"))


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. All rows and columns are preserved, and all other
    text, including nulls, is unchanged.
    """
    redact_udf = batch_udf(partial(_redact_batch, model, threshold), "string")
    return docs.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))
