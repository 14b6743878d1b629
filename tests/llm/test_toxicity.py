"""Check CRF inference against brute-force path enumeration and evaluate the model on held-out documents."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rulewatch.llm import jobs
from rulewatch.llm.crf import forward_backward
from rulewatch.llm.toxicity import (
    SampleLimits,
    fit_model,
    tokenize,
    score_toxicity,
    train,
)
from rulewatch.sources.inputs import read_stored
from tests.llm.corpus import documents, make_mixed_texts, random_prose, random_words

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["zorgle", "quixby", "wubwub"]


def make_toxic_words(rng: random.Random, n_words: int) -> list[str]:
    tokens = random_words(rng, n_words)
    position = rng.randrange(n_words)
    return (
        tokens[:position]
        + rng.choices(INSULTS, k=rng.randint(1, 3))
        + tokens[position:]
    )


def classify_texts(spark, model, texts: list[str | None]) -> list:
    verdicts_df = documents(spark, enumerate(texts)).select(
        "doc_id", score_toxicity(spark, model).alias("verdict")
    )
    return [verdict for _, verdict in sorted(verdicts_df.collect())]


@pytest.mark.parametrize("length", [1, 2, 5, 11])
@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force(length, coupling):
    odds = np.exp(np.random.default_rng(length).normal(0, 3, length)) * (
        np.arange(length) != 6
    )
    paths = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (paths[:, 1:] * paths[:, :-1]).sum(axis=1)
    path_weights = np.prod(odds**paths, axis=1) * np.exp(coupling * pair_counts)
    marginals, expected_pairs = forward_backward(odds, coupling)
    assert marginals == pytest.approx(path_weights @ paths / path_weights.sum())
    assert expected_pairs == pytest.approx(
        path_weights @ pair_counts / path_weights.sum()
    )


@pytest.mark.parametrize(
    "texts", [[text or "" for text in make_mixed_texts()], [""], ["?!", "a", "b"]]
)
def test_tokens_and_offsets_match_regex(texts):
    tokens, starts, ends = tokenize(pa.array(texts))
    matches = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    assert np.diff(tokens.offsets).tolist() == list(map(len, matches))
    assert list(zip(tokens.distinct.take(tokens.codes).to_pylist(), starts, ends)) == [
        (match[0], *match.span()) for doc_matches in matches for match in doc_matches
    ]


def test_model_trained_on_token_labels_predicts_spans_and_scores(spark):
    rng = random.Random(8)
    tokenized_docs = [
        make_toxic_words(rng, 40) if doc_id % 2 else random_words(rng, 40)
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, doc_id % 2, tokens, [int(token in INSULTS) for token in tokens])
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    model = fit_model(
        spark.createDataFrame(
            rows, "doc_id long, toxic int, tokens array<string>, tags array<int>"
        ),
        0.2,
    )
    assert model.tagger.coupling > 0

    long_text = random_prose(rng, 100_000)
    verdicts = classify_texts(
        spark,
        model,
        [
            "🙂 füan Zorgle, wubwub! lo quixby",
            "zorgle",
            f"{long_text} wubwub",
            long_text,
            None,
            "",
            "...",
        ],
    )
    spans = [[(span.start, span.end) for span in verdict.spans] for verdict in verdicts]
    assert spans == [
        [(7, 21), (26, 32)],
        [(0, 6)],
        [(len(long_text) + 1, len(long_text) + 7)],
        [],
        [],
        [],
        [],
    ]
    assert [verdict.score >= 0.7 for verdict in verdicts[:4]] == [
        True,
        True,
        True,
        False,
    ]
    assert [verdict.score for verdict in verdicts[4:]] == [0, 0, 0]


def test_training_on_document_labels_is_robust_to_duplicates(spark):
    rng = random.Random(9)
    duplicate_text = " ".join([*make_toxic_words(rng, 60), "harmless"])
    texts = [
        (
            " ".join(make_toxic_words(rng, 60))
            if doc_id % 4 == 0
            else random_prose(rng, 60)
        )
        for doc_id in range(400)
    ] + [duplicate_text] * 100
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(500)
    ] + [(0, 0), (1, None), (None, 1), (500, 1)]
    docs_df = documents(spark, [*enumerate(texts), (500, None), (4, texts[4])])
    model = train(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        SampleLimits(150, 12_000),
    )
    verdicts = classify_texts(
        spark,
        model,
        [" ".join(make_toxic_words(rng, 200)), f"harmless {random_prose(rng, 200)}"],
    )
    assert [verdict.score >= 0.7 for verdict in verdicts] == [True, False]


def test_model_trained_without_labels_flags_nothing(spark):
    model = train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert classify_texts(spark, model, []) == []
    assert [
        (verdict.score < 0.7, verdict.spans)
        for verdict in classify_texts(spark, model, ["zorgle"])
    ] == [(True, [])]


def test_accuracy_on_held_out_documents(spark, largest_sample_data):
    scores_df = jobs.toxicity_scores(spark, largest_sample_data).filter("held_out")
    labeled_df = scores_df.join(
        read_stored(spark, largest_sample_data, "labels"), "doc_id"
    ).select("toxic", "score", "predicted")
    toxic, score, predicted = np.array(labeled_df.collect()).T
    # In a few toxic sample documents, noise has overwritten every toxic word.
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.95
