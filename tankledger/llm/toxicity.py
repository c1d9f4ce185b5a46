"""Detect toxic documents and their toxic sentences, training only on document-level labels.

A document is modeled as a bag of sentences. Each sentence is toxic with a probability that is a logistic function of
its words, and the document is toxic if any sentence is (noisy-OR). Fitting this to document labels attributes each
label to the sentences that best explain it, so a short insult is detected as reliably in a long text as in a short one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from tankledger.llm import arrays
from tankledger.llm.frames import batch_udf, sanitize_text
from tankledger.sources.scratch import checkpoint_with_metrics

# Stems are built by stripping suffixes of these lengths. This lets inflected forms share evidence, without matching
# words that merely begin like an insult.
SUFFIX_LENGTHS = (0, 1, 2, 3)
MIN_STEM_LENGTH = 4
# Feature selection threshold: the minimum log-likelihood ratio of a feature's association with toxic texts.
MIN_EVIDENCE = 2.0
# Maximum fraction of the training sample's byte budget that a single text may use.
MAX_SHARE = 1 / 32

_SCORE_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)
_SENTENCE_TERMINATORS = arrays.byte_lookup_table(b".!?")


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where a sentence's log odds are `bias` plus the `weights` of its words (`word$`) and their stems.

    `leak` is the log odds that a document is toxic for a reason not explained by any sentence.
    """

    bias: float = -20.0
    leak: float = -6.0
    weights: dict[str, float] = field(default_factory=dict)


class _Sentences(NamedTuple):
    words: arrays.Words
    word_bounds: np.ndarray
    text_bounds: np.ndarray


def _split_sentences(data: np.ndarray, offsets: np.ndarray) -> _Sentences:
    """Split texts into sentences at newlines, and at any `.`, `!` or `?` not directly followed by a letter or digit."""
    is_alnum = arrays.alphanumeric_byte_mask(data)
    words = arrays.split_words(data, offsets, is_alnum)
    breaks = np.flatnonzero(
        (data[:-1] == ord("\n")) | (_SENTENCE_TERMINATORS[data[:-1]] & ~is_alnum[1:])
    )
    word_bounds = np.union1d(np.searchsorted(words.starts, breaks), words.bounds)
    return _Sentences(words, word_bounds, np.searchsorted(word_bounds, words.bounds))


def _build_features(vocabulary: pa.Array) -> pa.Array:
    """Return all whole-word features, followed by the stems for each suffix length (null where too short)."""
    words = pc.utf8_lower(vocabulary)
    stems = (
        pc.utf8_slice_codeunits(words, 0, -suffix_len) if suffix_len else words
        for suffix_len in SUFFIX_LENGTHS
    )
    stems = [
        pc.if_else(pc.less(pc.utf8_length(stem), MIN_STEM_LENGTH), None, stem)
        for stem in stems
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(words, "$", ""), *stems])


def _feature_indices(vocabulary: pa.Array, feature_names: pa.Array) -> np.ndarray:
    """Return each word's feature indices, one row per feature type. Unknown features map to `len(feature_names)`."""
    indices = pc.index_in(_build_features(vocabulary), feature_names).fill_null(
        len(feature_names)
    )
    return indices.to_numpy().reshape(1 + len(SUFFIX_LENGTHS), -1)


def _hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Return the negative log probability of being non-toxic. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, log_odds)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _select_toxic_features(
    words: arrays.Words, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the features that occur in toxic texts more than expected by chance, and their log-likelihood ratios."""
    feature_names = pc.unique(_build_features(words.vocabulary)).drop_null()
    word_to_text = arrays.owners(words.bounds)
    doc_counts = 0
    toxic_counts = 0
    for row in _feature_indices(words.vocabulary, feature_names):
        pairs = np.sort(row[words.ids].astype(np.int64) * len(is_toxic) + word_to_text)
        feature_ids, text_ids = np.divmod(
            pairs[arrays.run_bounds(pairs)[:-1]], len(is_toxic)
        )
        doc_counts += np.bincount(feature_ids, minlength=len(feature_names) + 1)[:-1]
        toxic_counts += np.bincount(
            feature_ids, is_toxic[text_ids], len(feature_names) + 1
        )[:-1]
    base_rate = (is_toxic[word_to_text].sum() + 1) / (len(word_to_text) + 2)
    rate = np.clip(toxic_counts / doc_counts, base_rate, 1 - 1e-12)
    llr = doc_counts * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
    # Require a non-toxic rate well below the expected one, or a common word would pass on a weak association.
    is_selected = (llr >= MIN_EVIDENCE) & (1 - rate < (1 - base_rate) / 2)
    return feature_names.filter(is_selected), llr[is_selected]


def build_loss_gradient(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[pa.Array, Callable[[np.ndarray, float, float], np.ndarray]]:
    """Return the selected features and the gradient function of the weighted log loss w.r.t. weights, bias and leak.

    The penalty shrinks weights towards zero, with stronger regularization for features with weaker evidence.
    """
    words, word_bounds, text_bounds = _split_sentences(*arrays.unpack_strings(texts))
    feature_names, llr = _select_toxic_features(words, is_toxic)
    features, shrinkage = (
        _feature_indices(words.vocabulary, feature_names),
        penalty / llr**2,
    )
    has_feature = (features < len(feature_names)).any(axis=0)[words.ids]
    word_ids = words.ids[has_feature]
    word_to_sentence = arrays.owners(word_bounds)[has_feature]
    features, sentence_to_text = features[:, word_ids], arrays.owners(text_bounds)

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        word_weights = np.append(weights, 0)[features].sum(axis=0)
        hazards = _hazard(
            bias + np.bincount(word_to_sentence, word_weights, len(sentence_to_text))
        )
        text_hazards = _hazard(leak) + np.bincount(
            sentence_to_text, hazards, len(is_toxic)
        )
        text_grad = sample_weights * np.where(
            is_toxic, -np.exp(-text_hazards) / _hazard_to_probability(text_hazards), 1
        )
        sentence_grad = text_grad[sentence_to_text] * _hazard_to_probability(hazards)
        weight_grad = sum(
            np.bincount(row, sentence_grad[word_to_sentence], len(feature_names) + 1)
            for row in features
        )[:-1]
        leak_grad = text_grad.sum() * _hazard_to_probability(_hazard(leak))
        return np.append(
            weight_grad + shrinkage * (1 + weights), [sentence_grad.sum(), leak_grad]
        )

    return feature_names, compute_gradient


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    steps: int,
) -> ToxicityModel:
    """Minimize the loss with projected Adam. Weights are non-negative, so benign words cannot offset toxic ones."""
    feature_names, compute_gradient = build_loss_gradient(
        texts, is_toxic, sample_weights, penalty
    )
    params = np.append(np.zeros(len(feature_names)), [-8.0, -6.0])
    lower_bounds = np.append(np.zeros(len(feature_names)), [ToxicityModel.bias, -12.0])
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.95 * avg_sq_grad + 0.05 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.95**step)) + 0.01)
        )
        params = np.maximum(
            params - 0.5 * (1 - step / (steps + 1)) * direction, lower_bounds
        )
    nonzero = np.flatnonzero(params[:-2])
    return ToxicityModel(
        *params[-2:].tolist(),
        dict(zip(feature_names.take(nonzero).to_pylist(), params[nonzero].tolist())),
    )


def _fits_within_budget(sizes: list[int], budget: int) -> Iterator[bool]:
    """Yield whether each size fits in the remaining budget, deducting those that do."""
    for size in sizes:
        yield (fits := size <= budget)
        budget -= size * fits


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 12 << 20,
    penalty: float = 3.0,
    steps: int = 200,
) -> ToxicityModel:
    """Train a model on the `text` of `docs` and the `toxic` column (1 or 0) of `labels`, joined on `doc_id`.

    Training uses a sample of at most `max_texts` distinct texts and `max_bytes` bytes, with half of each budget per
    class. Texts are sampled by hash and reweighted to the true class proportions. They are never truncated: a text
    that exceeds `MAX_SHARE` of `max_bytes`, or the remaining budget, is skipped. Duplicate texts count once and are
    toxic if any copy is labeled toxic. Null labels and ids are ignored. With no toxic examples, the model flags
    nothing as toxic.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic) = 1) AS toxic"))
    )
    sizes = docs.select(
        "doc_id",
        xxhash64(sanitize_text()).alias("draw"),
        octet_length(sanitize_text()).alias("bytes"),
    )
    deduped = (
        sizes.join(doc_labels, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.max("toxic"), F.min("doc_id"))
    )
    deduped, *class_counts = checkpoint_with_metrics(
        deduped.toDF("draw", "bytes", "toxic", "doc_id"),
        "count_if(NOT toxic)",
        "count_if(toxic)",
    )
    class_samples = []
    for label in (False, True):
        eligible = deduped.filter(
            (col("toxic") == label) & (col("bytes") <= max_bytes * MAX_SHARE)
        )
        candidates = eligible.orderBy("draw").limit(max_texts // 2).toArrow()
        class_samples.append(
            candidates.filter(
                np.fromiter(
                    _fits_within_budget(
                        candidates["bytes"].to_pylist(), max_bytes // 2
                    ),
                    bool,
                )
            )
        )
    if not len(class_samples[True]):
        return ToxicityModel()
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(
            pa.concat_tables(class_samples), deduped.schema
        )
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sample = (
        texts.join(sample_keys, ["doc_id", "draw"])
        .select("draw", "toxic", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = sample["toxic"].to_numpy()
    class_weights = np.array(class_counts) / np.maximum(
        [len(rows) for rows in class_samples], 1
    )
    return _fit(
        sample["text"],
        is_toxic,
        np.where(is_toxic, 1, class_weights[0] / class_weights[1]),
        penalty,
        steps,
    )


def _score_batch(
    model: ToxicityModel, sentence_threshold: float, texts: pa.Array
) -> pa.Array:
    data, offsets = arrays.unpack_strings(texts)
    words, word_bounds, text_bounds = _split_sentences(data, offsets)
    features = _feature_indices(
        words.vocabulary, pa.array(list(model.weights), pa.string())
    )
    word_weights = np.array([*model.weights.values(), 0.0])[features].sum(axis=0)
    sentence_weights = np.bincount(arrays.owners(word_bounds), word_weights[words.ids])
    # Ignore sentences with no toxic features, otherwise length alone could make a document score as toxic.
    hazards = np.where(sentence_weights > 0, _hazard(model.bias + sentence_weights), 0)
    sentence_to_text = arrays.owners(text_bounds)
    flagged = np.flatnonzero(_hazard_to_probability(hazards) >= sentence_threshold)
    byte_offsets = [
        offsets[sentence_to_text[flagged]],
        words.starts[word_bounds[flagged]],
        words.ends[word_bounds[flagged + 1] - 1],
    ]
    text_start, start, end = arrays.code_point_offsets(data, np.stack(byte_offsets))
    return arrays.build_struct_array(
        score=_hazard_to_probability(
            _hazard(model.leak) + np.bincount(sentence_to_text, hazards, len(texts))
        ),
        sentences=arrays.build_struct_lists(
            np.searchsorted(flagged, text_bounds),
            start=start - text_start,
            end=end - text_start,
            score=_hazard_to_probability(hazards[flagged]),
        ),
    )


def _score_column(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> Column:
    return batch_udf(partial(_score_batch, model, sentence_threshold), _SCORE_SCHEMA)(
        sanitize_text()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, document-level `score` (0 to 1), and toxic `sentences`.

    Sentences scoring at least `sentence_threshold` are reported as end-exclusive code point spans from their first to
    their last word. Null or empty text gets the model's leak probability and no sentences. Duplicate rows get the same
    score, and other columns are ignored. No shuffle is required.
    """
    return docs.select(
        "doc_id", _score_column(docs, model, sentence_threshold).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    return docs.filter(_score_column(docs, model)["score"] < threshold)
