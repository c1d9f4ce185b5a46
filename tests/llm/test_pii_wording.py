"""Test that the span classifier detects names the labelers miss. All people, places and companies are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tankledger.llm.pii import find_pii, train_pii
from tankledger.llm.pii_labelers import GIVEN_NAMES
from tankledger.llm.pii_wording import fit_lexical_model, score_lexical_features
from tests.llm.corpora import documents, prose

PERSON_TEMPLATES = [
    "we spoke with {} about it",
    "thanks to {}, who helped",
    "her brother {} said no",
    "a poem by {} (born",
]
NON_PERSON_TEMPLATES = [
    "we flew to {} in spring",
    "shares of {} fell again",
    "it is made by {} in bulk",
    "with {} installed",
]
SYLLABLES = (
    "ten dai mo yo kei ko ta na ka lin qui st bo ru vel ash mir zan ol pe".split()
)


def make_labeled_documents(
    seed: int, size: int, listed_share: float
) -> tuple[list[tuple], set[tuple]]:
    """Return rows with one capitalised phrase each, and the (doc_id, offset) of every character in a person's name."""
    rng = random.Random(seed)
    rows = []
    name_positions = set()
    for doc_id in range(size):
        words = [
            "".join(rng.choices(SYLLABLES, k=3)).title()
            for _ in range(rng.choice([2, 2, 3]))
        ]
        if (is_person := doc_id % 2) and rng.random() < listed_share:
            words[0] = rng.choice(sorted(GIVEN_NAMES)).title()
        sentence = rng.choice(
            PERSON_TEMPLATES if is_person else NON_PERSON_TEMPLATES
        ).format(phrase := " ".join(words))
        rows.append(
            (doc_id, text := f"{prose(seed + doc_id, 9)} {sentence} {prose(doc_id, 9)}")
        )
        name_positions |= {
            (doc_id, text.index(phrase) + offset)
            for offset in range(len(phrase) * is_person)
        }
    return rows, name_positions


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, make_labeled_documents(1, 800, listed_share=0.4)[0])


def test_detects_full_spans_of_unlisted_held_out_names(spark, training):
    def predict_positions(model):
        spans = (
            find_pii(documents(spark, rows), model)
            .selectExpr("doc_id", "inline(spans)")
            .collect()
        )
        return {
            (span.doc_id, offset)
            for span in spans
            for offset in range(span.start, span.end)
        }

    rows, expected = make_labeled_documents(5000, 400, listed_share=0)
    predicted = predict_positions(model := train_pii(training))
    recall = len(predicted & expected) / len(expected)
    precision = len(predicted & expected) / len(predicted)
    print(f"recall {recall:.3f}, precision {precision:.3f}")
    assert recall >= 0.9 and precision >= 0.9
    assert not predict_positions(replace(model, wording={}))


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(training):
    sampled_weights = train_pii(training, max_spans=450).wording
    assert (
        sampled_weights
        == train_pii(training.union(training).repartition(5), max_spans=450).wording
    )
    assert 0 < len(sampled_weights) < len(train_pii(training).wording)


def test_fit_minimizes_regularized_log_loss():
    def loss(weights):
        probs = np.array(
            [score_lexical_features(weights, features) for features in spans]
        )
        return (
            -sample_weights @ np.log(np.where(labels, probs, 1 - probs))
            + sum(w * w for w in weights.values()) / 2
        )

    rng = random.Random(0)
    spans = [rng.sample([*range(8), *range(200_000, 200_008)], 4) for _ in range(200)]
    labels = np.array([0 in features or 200_000 in features for features in spans])
    sample_weights = np.tile([1, 0.1], 100)
    fitted = fit_lexical_model(spans, labels, sample_weights)
    for feature, weight in fitted.items():
        assert loss(fitted) < min(
            loss(fitted | {feature: weight + step}) for step in (-0.05, 0.05)
        )
