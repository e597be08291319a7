"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different scripts and styles. A text is
rejected if it is much farther from its nearest centroid than sampled texts of the same language
and length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    greatest,
    xxhash64,
)

from muster.llm import arrays
from muster.llm import centroids as sparse
from muster.llm.centroids import Centroid, CentroidIndex, KMeans, SparseVectors
from muster.llm.corpus import require, sanitize_text, with_struct_fields
from muster.llm.tasks import map_batches, map_texts, short_lived_shuffles
from muster.storage.scratch import release_materialized, materialize

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
# Length band b contains the texts whose letter count has bit length b.
_NUM_BANDS = 33
_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, where centroid ``c`` belongs to ``languages[speaks[c]]``.

    ``typical[language, band]`` is the mean cosine similarity between sampled texts and their
    nearest centroid.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: CentroidIndex
    speaks: np.ndarray
    typical: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, cosine and length band (0 if no letters)."""
        vectors, bands = _vectorize_texts(texts, self.idf)
        centroid_idx, cosine = self.centroids.nearest(vectors, len(texts))
        return self.speaks[centroid_idx], cosine.clip(0, 1), bands


def fit_languages(
    docs: DataFrame,
    centroids: int = 4,
    sample_rows: int = 1000,
    feature_bits: int = 17,
    centroid_features: int = 8192,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are hashed to ``feature_bits`` bits regardless of the number of languages. Document
    frequencies cover all rows, including duplicates. Each language's ``centroids`` and mean cosine
    similarities are fitted on about ``sample_rows`` distinct texts, sampled by hash and not
    truncated. Each centroid keeps its top ``centroid_features`` weights, so a language adds at most
    256 kB to the model by default. If there are no usable rows, the model predicts ``und`` for
    every text and never rejects on distance.
    """
    require(
        min(centroids, sample_rows, centroid_features) > 0, "all sizes must be positive"
    )
    require(0 < feature_bits <= 24, "feature_bits must be from 1 to 24")
    spark = docs.sparkSession
    examples = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    with short_lived_shuffles(spark):
        idf = _compute_idf(examples, feature_bits)
        sample = _sample_vectors(
            examples, sample_rows, spark.sparkContext.broadcast(idf)
        )
        model = _build_model(
            KMeans(len(idf), centroids, centroid_features).fit(sample), idf
        )
        model = replace(model, typical=_compute_mean_cosines(sample, model))
    release_materialized(sample)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    Only ``text`` is read, and it is not truncated. A text scoring below ``tolerance`` times the
    mean for its language and length band is marked rejected but still gets the nearest language.
    A null text or one with no letters is labelled ``und``, scores 0 and is rejected. Ties go to the
    language that sorts first. All rows are kept, and existing columns with these three names are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    field_names = ["lang_pred", "score", "rejected"]

    def predict(texts: pa.Array) -> pa.Array:
        language_idx, cosine, band = broadcast_model.value.nearest(texts)
        rejected = (band == 0) | (
            cosine < tolerance * broadcast_model.value.typical[language_idx, band]
        )
        labels = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        predicted = labels.take(np.where(band == 0, 0, language_idx + 1))
        return pa.StructArray.from_arrays([predicted, cosine, rejected], field_names)

    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    result = map_texts(predict, return_type, sanitize_text(), max_bytes=_SLICE_BYTES)
    return with_struct_fields(docs, result, *field_names)


def _compute_idf(examples: DataFrame, feature_bits: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # The extra slot holds the document count.
        totals = np.zeros((1 << feature_bits) + 1, np.int64)
        for batch in arrays.iter_text_slices(batches, _SLICE_BYTES):
            (_, features, _), letter_counts = _count_ngrams(batch["text"], feature_bits)
            np.add.at(totals, features, 1)
            totals[-1] += np.count_nonzero(letter_counts)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_counts = map_batches(
        examples.select("text"), "feature int, texts long", count_doc_frequencies
    )
    doc_frequencies = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.zeros((1 << feature_bits) + 1)
    totals[doc_frequencies["feature"].to_numpy()] = doc_frequencies["texts"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_vectors(examples: DataFrame, sample_rows: int, idf: Broadcast) -> DataFrame:
    """Hash-sample about ``sample_rows`` distinct texts per language and materialize the vectors."""
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    candidates = examples.filter(col("text").rlike(r"\p{L}")).withColumn(
        "ticket", sample_key
    )
    fraction = sample_rows / approx_count_distinct("ticket")
    # Safe to broadcast: one threshold per language is far smaller than the model itself.
    thresholds = candidates.groupBy("lang").agg(
        greatest(fraction, F.min("ticket")).alias("limit")
    )
    sampled = candidates.join(broadcast(thresholds), "lang").filter(
        col("ticket") <= col("limit")
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in arrays.iter_text_slices(batches, _SLICE_BYTES):
            vectors, bands = _vectorize_texts(batch["text"], idf.value)
            yield [batch["lang"], bands, *sparse.pack_vectors(vectors, len(batch))]

    deduplicated = sampled.dropDuplicates(["lang", "ticket"]).sortWithinPartitions(
        "lang"
    )
    vectors = map_batches(
        deduplicated,
        f"label string, band int, {sparse.PACKED_VECTOR_SCHEMA}",
        vectorize,
    )
    return materialize(vectors, "language-sample")


def _build_model(
    centroids_by_lang: dict[str, list[Centroid]], idf: np.ndarray
) -> LanguageModel:
    """Build the model, dropping mislabelled clusters that are closer to another language."""

    def merge_centroids(lang_centroids: list[Centroid]) -> Centroid:
        total = sum(
            np.bincount(c.features, c.weights * c.members, len(idf))
            for c in lang_centroids
        )
        return Centroid.of_sum(total, sum(c.members for c in lang_centroids))

    centroids_by_lang = centroids_by_lang or {
        UNDETERMINED: [Centroid.of_sum(np.zeros(1), 0)]
    }
    centroids = [
        centroid
        for lang_centroids in centroids_by_lang.values()
        for centroid in lang_centroids
    ]
    language_idx = np.repeat(
        np.arange(len(centroids_by_lang)), [*map(len, centroids_by_lang.values())]
    )
    means = CentroidIndex([*map(merge_centroids, centroids_by_lang.values())], len(idf))
    matches_label = (
        means.nearest(sparse.centroids_to_vectors(centroids), len(centroids))[0]
        == language_idx
    )
    keep_mask = matches_label | ~np.isin(language_idx, language_idx[matches_label])
    index = CentroidIndex(list(compress(centroids, keep_mask)), len(idf))
    return LanguageModel(
        tuple(centroids_by_lang),
        idf,
        index,
        language_idx[keep_mask],
        np.zeros((len(centroids_by_lang), _NUM_BANDS)),
    )


def _compute_mean_cosines(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine per predicted language and length band, interpolating empty bands."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            centroid_idx, cosine = broadcast_model.value.centroids.nearest(
                sparse.unpack(batch), len(batch)
            )
            yield [broadcast_model.value.speaks[centroid_idx], cosine, batch["band"]]

    scored = map_batches(sample, "language int, cosine double, band int", score_batches)
    means = (
        scored.filter("band > 0")
        .groupBy("language", "band")
        .agg(F.round(avg("cosine"), 6))
    )
    curves = [{0: 0.0} for _ in model.languages]
    for language_idx, band, mean in sorted(means.collect()):
        curves[language_idx][band] = mean
    return np.array(
        [np.interp(range(_NUM_BANDS), [*curve], [*curve.values()]) for curve in curves]
    )


def _vectorize_texts(
    texts: pa.Array, idf: np.ndarray
) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's L2-normalized TF-IDF vector and length band."""
    (rows, features, counts), letter_counts = _count_ngrams(
        texts, len(idf).bit_length() - 1
    )
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    norms = np.sqrt(np.bincount(rows, weights * weights), dtype=np.float32)
    return (rows, features, weights / norms[rows]), np.frexp(letter_counts)[1]


def _count_ngrams(
    texts: pa.Array, feature_bits: int
) -> tuple[SparseVectors, np.ndarray]:
    """Count each text's n-grams (within lowercased words, including boundaries) and letters."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) for text in padded])
    text_idx = np.repeat(np.arange(len(padded), dtype=np.uint32), sizes)
    is_letter = _build_letter_mask()[code_points]
    code_points = code_points * is_letter

    rows, features = [], []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :] + n) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if n <= 2:
            is_valid = is_letter[: len(hashes)] | is_letter[n - 1 :]
        else:
            is_valid = is_valid[:-1] & is_letter[n - 2 : -1]
        rows.append(text_idx[: len(hashes)][is_valid])
        features.append(hashes[is_valid] * _HASH_MULTIPLIER >> (32 - feature_bits))
    ngram_counts = arrays.count_features(
        np.concatenate(rows), np.concatenate(features), feature_bits
    )
    return ngram_counts, np.add.reduceat(
        is_letter, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )


@cache
def _build_letter_mask() -> np.ndarray:
    """Build a boolean lookup table marking which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
