"""Tests for the toxicity classifier on synthetic texts with placeholder insults."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, xxhash64

from muster.llm.toxicity import FtrlSettings, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(rng, is_toxic):
    """Generate a text. Toxic ones have an insult, or "you" and "weasel" only one word apart."""
    toxic_phrase = rng.choice(
        ["Grobnik", "grobniks", f"you {random_words(rng, 1)} weasel"]
    )
    benign_phrase = rng.choice(["", f"you {random_words(rng, 4)} weasel"])
    return f"{random_words(rng, 15)} {toxic_phrase if is_toxic else benign_phrase}, {random_words(rng, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    targets = [int(rng.random() < 0.3) for _ in range(2400)]
    texts = [example(rng, target) for target in targets]
    docs = documents(spark, [*texts, texts[0], None], [*range(2400), 0, 2400])
    labels = [
        *enumerate(targets),
        (1, targets[1]),
        (2, None),
        (2400, 0),
        (None, 1),
        (9999, 1),
        (3, 7),
    ]
    docs = with_conflicting_columns(docs, "toxic")
    settings = FtrlSettings(max_examples=2000, shards=2)
    return fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels), settings)


def test_sparse_model_classifies_unseen_texts(spark, model):
    rng, targets = random.Random(2), [0, 1] * 200
    scored = score_toxicity(
        documents(spark, [example(rng, target) for target in targets]), model
    )
    n_correct = sum(
        targets[doc_id] == predicted
        for doc_id, predicted in rows(scored, "doc_id", "predicted")
    )
    assert n_correct >= 0.98 * len(targets)
    assert len(model.features) < 2000


def test_every_row_is_scored_on_its_full_text(spark, model):
    prefix = random_words(random.Random(3), 20_000)
    texts = [*EDGE_CASE_TEXTS, prefix, prefix + " grobnik" * 400]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [*range(len(texts))] * 2), "score", "predicted"
    )
    scored = rows(score_toxicity(docs, model), "doc_id", "score", "predicted")
    assert scored[::2] == scored[1::2]
    assert scored[0][1] == scored[2][1] and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert [predicted for *_, predicted in scored[::2]] == [0] * (len(texts) - 1) + [1]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, label):
    rng = random.Random(4)
    docs = documents(spark, [random_words(rng, 30) for _ in range(60)])
    model = fit_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(doc_id, label) for doc_id in range(50)])
    )
    assert set(rows(score_toxicity(docs, model), "predicted")) == {(label,)}


def test_score_is_one_half_without_training_data(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert rows(score_toxicity(documents(spark, ["a"]), model, threshold=0.5)) == [
        (0, "a", 0.5, 1)
    ]


def reference_features(text):
    words = re.findall("[a-z0-9]+", text.lower())
    counts = Counter((1, "word", word) for word in words)
    counts.update(
        (1, "stem", word[:n]) for word in words for n in (4, 5, 6) if len(word) > n
    )
    counts.update(
        (0.25, gap, *pair) for gap in (1, 2) for pair in zip(words, words[gap:])
    )
    scale = math.sqrt(100 / (100 + len(words)))
    return {None: 3, **{f: (1 + math.log(n)) * f[0] * scale for f, n in counts.items()}}


def reference_ftrl(examples, settings):
    """Fit weights with the published per-coordinate FTRL algorithm, without feature hashing."""
    counts = Counter((feature, label) for x, label in examples for feature in x)
    priors = [
        (sum(label == k for _, label in examples) + 1) / (len(examples) + 2)
        for k in (0, 1)
    ]
    log_ratios = {
        i: abs(
            math.log((counts[i, 1] / priors[1] + 4) / (counts[i, 0] / priors[0] + 4))
        )
        for i, _ in counts
        if counts[i, 0] + counts[i, 1] > 1
    } | {None: 1}
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0
            if abs(z[i]) <= settings.l1
            else (math.copysign(settings.l1, z[i]) - z[i]) / denominator
        )

    for features, label in examples * settings.epochs:
        x = {
            i: value * log_ratios[i] for i, value in features.items() if i in log_ratios
        }
        error = 1 / (1 + math.exp(-sum(get_weight(i) * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / settings.alpha
            z[i], n[i] = z[i] + gradient - sigma * get_weight(i), n[i] + gradient**2
    return {i: get_weight(i) * log_ratios[i] for i in log_ratios if get_weight(i)}


def test_single_shard_weights_and_scores_match_reference_ftrl(spark):
    rng = random.Random(5)
    settings = FtrlSettings(epochs=3, shards=1, l1=1)
    targets = [1, 1, *(int(rng.random() < 0.3) for _ in range(150))]
    texts = [example(rng, target) for target in targets]
    texts[1] = f"{random_words(rng, 10)} " * 30_000 + "grobnik"
    docs = documents(spark, texts)
    conflicting_label = (0, 0)
    model = fit_toxicity(
        docs,
        make_df(spark, LABELS_SCHEMA, [*enumerate(targets), conflicting_label]),
        settings,
    )

    order = [n for _, n in rows(docs, xxhash64("doc_id"), "doc_id")]
    weights = reference_ftrl(
        [(reference_features(texts[n]), targets[n]) for n in order], settings
    )
    assert sorted(model.weights) == pytest.approx(sorted(weights.values()), abs=1e-3)
    margins = [
        sum(weights.get(i, 0) * x for i, x in reference_features(t).items())
        for t in texts
    ]
    expected = [1 / (1 + math.exp(-margin)) for margin in margins]
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-3)


def test_whitespace_padding_does_not_change_weights(spark):
    rng, targets = random.Random(6), [0, 0, 1] * 100
    texts = [example(rng, target) for target in targets]
    labels = make_df(spark, LABELS_SCHEMA, enumerate(targets))
    unpadded, padded = (
        fit_toxicity(
            documents(spark, [text + pad for text in texts]),
            labels,
            FtrlSettings(epochs=3),
        )
        for pad in ("", " " * 75_000)
    )
    assert (
        len(unpadded.weights) and unpadded.weights.tolist() == padded.weights.tolist()
    )


@pytest.mark.parametrize("shards", [1, 16, 64])
def test_held_out_recall_is_independent_of_shard_count(spark, data_root, shards):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, labels.filter(~held_out), FtrlSettings(shards=shards))
    scored = score_toxicity(docs.join(labels.filter(held_out), "doc_id"), model)
    positive_rates = dict(rows(scored.groupBy("toxic").avg("predicted")))
    assert positive_rates[0] < 0.01 and positive_rates[1] >= 0.9
