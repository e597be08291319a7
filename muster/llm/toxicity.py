"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., 2013).

The features are hashed words, stems, bigrams and 1-skip bigrams. Each feature has its own learning
rate, and the L1 penalty leaves nearly all weights at exactly zero. During training, features are
scaled by their absolute naive Bayes log-count ratio (Wang and Manning, 2012), so that with few
examples the weight goes to discriminative words rather than merely frequent ones.

Support and log-count ratios are computed over the whole sample. In each epoch, all shards then
start from the same FTRL accumulators and train on one example at a time. Their updates are merged,
and the penalty applies to the merged state. Summing the updates overshoots where shards agree, and
averaging them converges slowly where they do not, so a line search on the training loss picks a
scale between the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, pmod, xxhash64

from muster.llm import arrays
from muster.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    require,
    sanitize_text,
)
from muster.llm.tasks import map_batches, map_texts, short_lived_shuffles
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

# Each feature family has its own hash range, so the many word pairs in a long text cannot
# collide with a discriminative word. The first index after these ranges is the intercept.
_WORDS, _STEMS, _BIGRAMS, _SKIP_GRAMS = range(4)
_FAMILY_BITS = 22
_INTERCEPT_INDEX = 4 << _FAMILY_BITS
# Word pairs are numerous and mostly occur once. Downweight them so they need more evidence.
_FAMILY_VALUES = np.array([1.0, 1.0, 0.25, 0.25, 1.0])
_INTERCEPT_VALUE = 3.0
_STEM_BYTES = (4, 5, 6)
# Length normalization has little effect on texts of up to about this many words.
_SHORT_TEXT_LENGTH = 100
# Smoothing for log-count ratios: pseudo-documents added per feature, toxic at the base rate.
_NEUTRAL_TEXTS = 4
# Bit width of the ranges used to count features, and number of scales tried per merge.
_RANGE_BITS = 18
_MERGE_SCALES = 7
_WORD_BYTES = arrays.byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters. A feature's learning rate is ``alpha / (beta + norm of its past gradients)``.

    At most ``max_examples`` labelled documents are sampled by id hash and read in full. Of the
    features that occur in several of them, the ``max_features`` most discriminative are selected.
    Training runs for ``epochs`` passes in ``shards`` parallel tasks. These settings are independent
    of the data size, and the number of shards has little effect on model quality.
    """

    alpha: float = 10.0
    beta: float = 5.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 12
    max_examples: int = 20_000
    max_features: int = 1 << 16
    shards: int = 4

    def __post_init__(self) -> None:
        sizes = (self.epochs, self.max_examples, self.max_features, self.shards)
        require(
            min(self.alpha, self.beta, *sizes) > 0,
            "rates, epochs and sizes must be positive",
        )
        require(min(self.l1, self.l2) >= 0, "penalties must not be negative")

    def weights(self, z: np.ndarray, gradient_norm: np.ndarray) -> np.ndarray:
        """Compute the weights with the closed-form solution of the proximal step."""
        thresholded_z = z - np.maximum(np.minimum(z, self.l1), -self.l1)
        return -thresholded_z / ((self.beta + gradient_norm) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of sorted ``features`` and their nonzero ``weights``, usually about 100."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features, values = _features(texts)
        indices = (
            pc.index_in(features, pa.array(self.features)).fill_null(-1).to_numpy()
        )
        terms = np.append(self.weights, 0)[indices] * values
        return _sigmoid(np.bincount(rows, terms, len(texts)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null and other label values are ignored, as are labels without a document. A document with both
    labels counts as toxic. With no examples, the model has no weights and scores every text 0.5.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    candidates = doc_labels.join(texts, "doc_id", "left_semi").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    with short_lived_shuffles(docs.sparkSession):
        sample = texts.join(
            broadcast(candidates.limit(settings.max_examples)), "doc_id"
        )
        examples = materialize(
            sample, "toxicity-examples", toxic=count_if(col("toxic") == 1)
        )
        features, log_ratios = _select_features(examples, settings)
        vectors = _vectorize_examples(examples, features, log_ratios)
    weights = (
        _train_weights(vectors, len(features), settings) * log_ratios
        if len(features)
        else log_ratios
    )
    release_materialized(examples, vectors)
    return ToxicityModel(
        features[weights != 0], weights[weights != 0].astype(np.float32)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, which is 1 when ``score >= threshold``.

    Only ``text`` is read, without truncation. Null and empty texts get the intercept-only score.
    All rows are preserved, and existing columns with these two names are replaced.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        lambda texts: pa.array(model_broadcast.value.scores(texts)),
        "double",
        sanitize_text(),
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (rows, features, values), sorted by row."""
    words = arrays.WordSpans.of(pc.utf8_lower(texts), _WORD_BYTES)
    word_rows = arrays.owners(words.offsets)
    hashes = words.hashes
    families = [(_WORDS, word_rows, hashes)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        stems = arrays.hash_spans(
            words.data, words.starts[long_words], np.full(len(long_words), size)
        )
        families.append((_STEMS, word_rows[long_words], stems))
    for family, gap in ((_BIGRAMS, 1), (_SKIP_GRAMS, 2)):
        pair_starts = np.flatnonzero(word_rows[gap:] == word_rows[:-gap])
        pairs = arrays.mix64(
            hashes[pair_starts] * arrays.GOLDEN_RATIO_64 + hashes[pair_starts + gap]
        )
        families.append((family, word_rows[pair_starts], pairs))

    rows = [np.arange(len(texts)), *(rows for _, rows, _ in families)]
    buckets = [
        hashed >> (64 - _FAMILY_BITS) | family_id << _FAMILY_BITS
        for family_id, _, hashed in families
    ]
    buckets = [np.full(len(texts), _INTERCEPT_INDEX, np.uint64), *buckets]
    rows, features, counts = arrays.count_features(
        np.concatenate(rows), np.concatenate(buckets), _INTERCEPT_INDEX.bit_length()
    )
    scale = np.sqrt(_SHORT_TEXT_LENGTH / (_SHORT_TEXT_LENGTH + words.counts))
    values = (
        (1 + np.log(counts)) * _FAMILY_VALUES[features >> _FAMILY_BITS] * scale[rows]
    )
    return (
        rows,
        features,
        np.where(features == _INTERCEPT_INDEX, _INTERCEPT_VALUE, values),
    )


def _select_features(
    examples: DataFrame, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features selected for training and their absolute log-count ratios.

    Most word pairs occur in a single example and would only cause overfitting. Tasks therefore
    pack occurrences by feature range, and only recurring features become rows.
    """
    metrics = get_observed_metrics(examples)
    priors = np.array(
        [[metrics["rows"] - metrics["toxic"] + 1], [metrics["toxic"] + 1]]
    ) / (metrics["rows"] + 2)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in arrays.iter_text_slices(batches):
            rows, features, _ = _features(batch["text"])
            occurrences = np.sort(
                (2 * features + batch["toxic"].to_numpy()[rows]).astype(np.uint32)
            )
            starts = arrays.run_starts(range_ids := occurrences >> _RANGE_BITS + 1)
            yield [
                range_ids[starts],
                arrays.to_binary_array(
                    occurrences, np.append(starts, len(occurrences))
                ),
            ]

    def score_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for range_id, range_rows in groupby(packed_rows, itemgetter("range")):
            range_start = range_id << _RANGE_BITS
            counts = np.zeros(2 << _RANGE_BITS, np.int64)
            for row in range_rows:
                np.add.at(
                    counts, np.frombuffer(row["seen"], np.uint32) - 2 * range_start, 1
                )
            recurring = np.flatnonzero(counts[::2] + counts[1::2] > 1)
            doc_counts = counts.reshape(-1, 2)[recurring].T
            features = range_start + recurring
            log_clean, log_toxic = np.log(doc_counts / priors + _NEUTRAL_TEXTS)
            log_ratios = np.where(
                features == _INTERCEPT_INDEX, 1, np.abs(log_toxic - log_clean)
            )
            importance = log_ratios * np.abs(
                doc_counts[1] - priors[1] * doc_counts.sum(axis=0)
            )
            yield [
                features,
                log_ratios,
                np.where(features == _INTERCEPT_INDEX, np.inf, importance),
            ]

    packed = map_batches(
        examples, "range int, seen binary", pack_occurrences
    ).repartition("range")
    schema = "feature long, evidence double, merit double"
    scored = map_batches(packed.sortWithinPartitions("range"), schema, score_features)
    top_features = (
        scored.orderBy(desc("merit"), "feature").limit(settings.max_features).toArrow()
    )
    return tuple(
        top_features.sort_by("feature")[name].to_numpy()
        for name in ("feature", "evidence")
    )


def _vectorize_examples(
    examples: DataFrame, features: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    """Build sparse vectors: ``places`` index ``features``, and ``values`` are scaled by ``log_ratios``."""
    features_broadcast = examples.sparkSession.sparkContext.broadcast(
        (features, log_ratios)
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        selected_features, scales = features_broadcast.value
        for batch in arrays.iter_text_slices(batches):
            rows, batch_features, values = _features(batch["text"])
            indices = (
                pc.index_in(batch_features, pa.array(selected_features))
                .fill_null(-1)
                .to_numpy()
            )
            rows, values, indices = (
                column[indices >= 0] for column in (rows, values, indices)
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            columns = indices, (values * scales[indices]).astype(np.float32)
            packed = (arrays.to_binary_array(column, offsets) for column in columns)
            yield [batch["doc_id"], batch["toxic"], *packed]

    schema = "doc_id long, toxic int, places binary, values binary"
    return materialize(map_batches(examples, schema, vectorize), "toxicity-vectors")


def _train_weights(
    vectors: DataFrame, num_features: int, settings: FtrlSettings
) -> np.ndarray:
    """Train and return the weights. The state holds FTRL's ``z`` and the squared gradient sums."""
    shards = (
        vectors.withColumn("shard", pmod(F.hash("doc_id"), settings.shards))
        .repartitionById(settings.shards, "shard")
        .sortWithinPartitions("shard", xxhash64("doc_id"), "doc_id")
        .persist()
    )

    def sum_over_shards(func: Callable, params: np.ndarray, *args) -> np.ndarray:
        params_broadcast = vectors.sparkSession.sparkContext.broadcast(params)
        results = map_batches(
            shards, "shard int, part binary", func, params_broadcast, *args
        ).collect()
        params_broadcast.destroy()
        return sum(np.frombuffer(result) for _, result in sorted(results))

    state = np.zeros((2, num_features))
    scales = 1 / np.geomspace(settings.shards, 1, _MERGE_SCALES)
    try:
        for _ in range(settings.epochs):
            delta = sum_over_shards(_train_shards, state, settings).reshape(state.shape)
            candidate_states = state + scales[:, None, None] * delta
            weights = settings.weights(
                candidate_states[:, 0], np.sqrt(candidate_states[:, 1])
            )
            best_index = sum_over_shards(
                _compute_shard_losses, weights.astype(np.float32)
            ).argmin()
            state = candidate_states[best_index]
    finally:
        shards.unpersist()
    return weights[best_index]


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Lazily group examples by shard, as ``(shard, label, indices, values)`` tuples."""

    def unpack(row: dict) -> tuple:
        vector = np.frombuffer(row["places"], np.int32), np.frombuffer(
            row["values"], np.float32
        )
        return row["shard"], row["toxic"], *vector

    return groupby(
        (unpack(row) for batch in batches for row in batch.to_pylist()), itemgetter(0)
    )


def _train_shards(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: FtrlSettings
) -> Iterator[list]:
    for shard, examples in _group_by_shard(batches):
        z, sum_squares = state = start.value.copy()
        for _, label, indices, x in examples:
            old_z = z.take(indices)
            old_sum_squares = sum_squares.take(indices)
            old_norm = np.sqrt(old_sum_squares)
            weights = settings.weights(old_z, old_norm)
            gradient = (_sigmoid((weights * x).sum()) - label) * x
            sum_squares[indices] = new_sum_squares = (
                old_sum_squares + gradient * gradient
            )
            sigma = (np.sqrt(new_sum_squares) - old_norm) / settings.alpha
            z[indices] = old_z + gradient - sigma * weights
        yield [[shard], [(state - start.value).tobytes()]]


def _compute_shard_losses(
    batches: Iterator[pa.RecordBatch], candidates: Broadcast
) -> Iterator[list]:
    """Compute each shard's logistic loss for every weight vector in ``candidates``."""
    for shard, examples in _group_by_shard(batches):
        losses = np.zeros(len(candidates.value))
        for _, label, indices, x in examples:
            margins = (candidates.value.take(indices, axis=1) * x).sum(axis=1)
            losses += np.logaddexp(0, -margins if label else margins)
        yield [[shard], [losses.tobytes()]]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
