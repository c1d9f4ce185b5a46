"""Score a span from its character features and surrounding tokens when all labelers abstain.

The classifier does not use the votes as features. It is trained on the spans they label, so it generalises to spans
that no pattern or gazetteer covers. Spans without votes are unlabelled and serve only as low-weight background
examples (Liu et al., 2003), so that features common throughout the corpus are not treated as evidence of PII.
"""

import re
import zlib
from collections.abc import Sequence

import numpy as np

from tankledger.llm import arrays
from tankledger.llm.pii_labelers import CONTEXT_CHARS, FAMILY_NAMES, Candidate

# Log odds of a span whose features were all unseen in training.
BIAS = -2.0
# Sample weight of an unlabelled span relative to a labelled one.
BACKGROUND_WEIGHT = 0.1

# Number of feature hashing buckets. Character trigrams use a second range of the same size after these.
_NUM_HASH_BUCKETS = 1 << 17
# Trigrams are downweighted because a span has many more of them than context features.
_TRIGRAM_VALUE = 0.25
# Longer values are not human-written names or numbers, so they rely on context and shape instead of trigrams.
_MAX_TRIGRAM_CHARS = 64
_TOKEN_PATTERN = re.compile(r"\w+|\S")
_SHAPE_CLASSES = [
    (re.compile(pattern), symbol)
    for pattern, symbol in [(r"[^\W\dA-Z_]+", "a"), ("[A-Z]+", "A"), (r"\d", "0")]
]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def wording(text: str, span: Candidate) -> list[int]:
    """Return the hash buckets of a span's context tokens, shape and trigrams, using its kind as the hash seed."""
    start, end, _, evidence = span
    shape = value = text[start:end]
    for pattern, symbol in _SHAPE_CLASSES:
        shape = pattern.sub(symbol, shape)
    *_, prev2, prev1 = (
        "",
        "",
        *_TOKEN_PATTERN.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower()),
    )
    next1, next2, *_ = (
        *_TOKEN_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower()),
        "",
        "",
    )
    features = [
        f"<{prev1}",
        f"<<{prev2} {prev1}",
        f">{next1}",
        f">>{next1} {next2}",
        f"{prev1}<{shape}>{next1}",
    ]
    if value.rpartition(" ")[2].lower() in FAMILY_NAMES:
        features.append("family name")
    padded = f" {value} " if len(value) <= _MAX_TRIGRAM_CHARS else ""
    trigrams = {padded[i : i + 3] for i in range(len(padded) - 2)}
    return sorted(
        offset + zlib.crc32(feature.encode(), evidence.kind) % _NUM_HASH_BUCKETS
        for offset, group in [(0, features), (_NUM_HASH_BUCKETS, trigrams)]
        for feature in group
    )


def _sparse_entries(
    spans: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans' sparse feature matrix in COO format, as row indices, hash buckets and values."""
    rows = arrays.owners(
        arrays.lengths_to_offsets([len(span_buckets) for span_buckets in spans])
    )
    buckets = np.fromiter(
        (bucket for span_buckets in spans for bucket in span_buckets),
        np.int64,
        len(rows),
    )
    return rows, buckets, np.where(buckets < _NUM_HASH_BUCKETS, 1.0, _TRIGRAM_VALUE)


def fit_lexical_model(
    spans: Sequence[Sequence[int]],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 1.0,
    n_iter: int = 150,
) -> dict[int, float]:
    """Fit weighted logistic regression with Adam and return the weight of each hash bucket that the spans use."""
    rows, buckets, values = _sparse_entries(spans)
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    weights, first_moment, second_moment = np.zeros((3, len(active_buckets)))
    for step in range(1, n_iter + 1):
        errors = sample_weights * (
            logistic(BIAS + np.bincount(rows, weights[columns] * values, len(spans)))
            - labels
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, len(active_buckets))
            + l2_penalty * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.1)
        )
        weights = weights - 0.3 * (1 - step / (n_iter + 1)) * direction
    return dict(zip(active_buckets.tolist(), weights.tolist()))


def score_lexical_features(weights: dict[int, float], buckets: Sequence[int]) -> float:
    """Return the PII probability of a span with the given hashed features."""
    weighted_sum = sum(
        weights.get(bucket, 0.0)
        * (1.0 if bucket < _NUM_HASH_BUCKETS else _TRIGRAM_VALUE)
        for bucket in buckets
    )
    return float(logistic(BIAS + weighted_sum))
