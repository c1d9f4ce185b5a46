"""Test that document-level labels are sufficient to detect toxic documents and sentences."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tankledger.llm.queries import toxicity_scores
from tankledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    build_loss_gradient,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    prose,
    table,
)

# Synthetic insults used only in tests.
INSULTS = ["snorflet", "glaxwit", "pfuschnik"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, f"{prose(n, 40)} {'' if n % 4 else INSULTS[n % 3]} {prose(n + 500, 40)}")
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 1),
        (None, 1),
        (9000, 0),
        (9001, 0),
        (9100, None),
    ]
    return documents(spark, rows + make_edge_case_rows()), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = "Größe 😀. " + prose(1000, 600_000)
    toxic_text = f"{clean_text}\nWhat a “GLAXWIT” you are! Good night."
    scored = collect_by_doc_id(
        score_toxicity(documents(spark, [(1, clean_text), (2, toxic_text)]), model)
    )
    assert scored[1].score < 0.5 < scored[2].score and not scored[1].sentences
    assert [toxic_text[span.start : span.end] for span in scored[2].sentences] == [
        "What a “GLAXWIT” you are"
    ]


def test_oversized_training_documents_do_not_skew_weights(spark, labelled, model):
    docs_df, labels_df = labelled
    oversized_df = documents(
        spark, [(-1, prose(1, 1000) * 1100), (-2, prose(2, 1000) * 1100)]
    )
    assert train_toxicity(
        docs_df.union(oversized_df),
        labels_df.union(table(spark, [(-1, 1), (-2, 0)], LABELS_SCHEMA)),
    ).weights == (pytest.approx(model.weights, abs=0.2))


def test_scores_match_reference_noisy_or(spark):
    def reference_score(text):
        non_toxic_prob = 1 - 1 / (1 + math.exp(-model.leak))
        for sentence in re.split(r"\n|[.!?](?!\w)", text.lower()):
            words = re.findall(r"\w+", sentence)
            stems = [
                word[: len(word) - suffix_len]
                for word in words
                for suffix_len in range(4)
                if len(word) - suffix_len >= 4
            ]
            if weight_sum := sum(
                model.weights.get(feature, 0)
                for feature in [*stems, *(f"{word}$" for word in words)]
            ):
                non_toxic_prob *= 1 - 1 / (1 + math.exp(-model.bias - weight_sum))
        return 1 - non_toxic_prob

    texts = [prose(n, 10 * n, 30_000) for n in range(40)]
    features = [
        word[:4] if n % 2 else f"{word}$"
        for n, word in enumerate(re.findall(r"\w+", " ".join(texts))[::150])
    ]
    model = ToxicityModel(
        -3.0, -4.0, {feature: 0.5 + n % 4 for n, feature in enumerate(features)}
    )
    scored = collect_by_doc_id(
        score_toxicity(documents(spark, list(enumerate(texts))), model)
    )
    assert [scored[n].score for n in range(40)] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_gradient_matches_finite_differences_of_noisy_or_loss():
    def reference_loss(params):
        weights, (bias, leak), loss = (
            dict(zip(features.to_pylist(), params)),
            params[-2:],
            0,
        )
        for text, is_toxic, sample_weight in zip(texts, labels, sample_weights):
            non_toxic_prob = 1 / (1 + math.exp(leak))
            for words in filter(
                None,
                (
                    re.findall(r"\w+", sentence)
                    for sentence in re.split(r"\n|[.!?](?!\w)", text)
                ),
            ):
                stems = [
                    word[: len(word) - suffix_len]
                    for word in words
                    for suffix_len in range(4)
                    if len(word) - suffix_len >= 4
                ]
                weight_sum = sum(
                    weights.get(feature, 0)
                    for feature in [*stems, *(f"{word}$" for word in words)]
                )
                non_toxic_prob /= 1 + math.exp(bias + weight_sum)
            loss -= sample_weight * math.log(
                1 - non_toxic_prob if is_toxic else non_toxic_prob
            )
        return loss

    texts = [
        f"{prose(n, 20)} {'' if n % 4 else INSULTS[n % 3]} {prose(n + 500, 20)}"
        for n in range(60)
    ]
    labels = np.arange(60) % 4 == 0
    sample_weights = np.linspace(0.5, 2, 60)
    features, gradient = build_loss_gradient(
        pa.array(texts), labels, sample_weights, penalty=0
    )
    params = np.append(np.linspace(0.1, 1, len(features)), [-3, -4])
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-5
        for step in 1e-5 * np.eye(len(params))
    ]
    assert len(features) >= 15 and gradient(params[:-2], *params[-2:]) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(bias=-2.0, leak=-3.0, weights={"rude$": 2.0, "nast": 3.0})
    (row,) = score_toxicity(
        documents(spark, [(1, "So rude. Fine! Nastier, rude v1.2\nnas")]), model, 0.1
    ).collect()
    probs = [1 / (1 + math.exp(-log_odds)) for log_odds in (0, 3, -3)]
    assert [tuple(span) for span in row.sentences] == [
        (0, 7, 0.5),
        (15, 33, pytest.approx(probs[1])),
    ]
    assert row.score == pytest.approx(1 - math.prod(1 - prob for prob in probs))


def test_flags_unseen_inflection_but_not_longer_word_with_same_prefix(spark):
    suffixes = ["", "s", "en", "ed", "ing", "ish", "y"]
    rows = [
        (n, prose(n, 60) + f" snorflet{suffixes[n % 7]}" * (n % 4 == 0))
        for n in range(240)
    ]
    model = train_toxicity(
        documents(spark, rows),
        table(spark, [(n, int(n % 4 == 0)) for n in range(240)], LABELS_SCHEMA),
    )
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(1, "You snorfleter."), (2, "Visit Snorfletonville.")]),
            model,
        )
    )
    assert scored[2].score < 0.5 < scored[1].score


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "You snorflet.")])
    scored_df = score_toxicity(docs_df, model)
    assert sorted(row.score >= 0.5 for row in scored_df.collect()) == [False] * len(
        make_edge_case_rows()
    ) + [True]
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    docs_df, labels_df = labelled
    sampled_model = train_toxicity(docs_df, labels_df, max_texts=60)
    assert sampled_model != model and sampled_model == train_toxicity(
        docs_df.repartition(5), labels_df.repartition(2), max_texts=60
    )
    assert train_toxicity(docs_df, labels_df, max_bytes=10) == ToxicityModel()


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(0, 1), (1, 0)], [(4, 1)]])
def test_training_with_insufficient_labels_returns_valid_model(spark, labels):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    model = train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, train_toxicity(docs_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, samples):
    labels_df = spark.read.parquet(str(samples / "sf0.1" / "labels.parquet"))
    rows = (
        toxicity_scores(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
