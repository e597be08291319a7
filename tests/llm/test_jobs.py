"""Test the built-in jobs on the sample corpus against SQL, reference libraries and held-out data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from muster.llm import jobs, sql
from tests.llm.support import reference_encoder, run_documents_sql
from tests.support import rows


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def token_ids(sample_dir):
    encode = reference_encoder(jobs.BYTE_BPE)
    return {
        doc_id: encode(text)
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.license_scan, sql.LICENSE_MARKERS),
        (jobs.near_duplicates, sql.NEAR_DUPLICATES),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
        (jobs.benchmark_matches, sql.BENCHMARK_MATCHES),
        (jobs.url_verdicts, sql.MATCHING_URL_RULES),
    ],
    ids=["licenses", "near_duplicates", "repeats", "search", "urls"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    columns, expected = run_documents_sql(sample_dir, statement)
    assert rows(job(spark, sample_dir), *columns) == expected


def test_packed_pieces_have_valid_checksums_and_low_padding(
    spark, sample_dir, token_ids
):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        ids = [*token_ids[piece.doc_id], 2][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.02 * total_tokens / 1024


def test_token_counts(spark, sample_dir, token_ids):
    counts = rows(
        jobs.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == sorted(
        (doc_id, len(ids), len(ids) > 512) for doc_id, ids in token_ids.items()
    )


def test_sentence_pieces(spark, sample_dir):
    encode = reference_encoder(jobs.PIECE_MODEL)
    texts = column(sample_dir, "documents", "text")
    actual = rows(
        jobs.sentence_pieces(spark, sample_dir), "doc_id", "piece_ids", "round_trip"
    )
    assert actual == sorted(
        (doc_id, encode(text), True) for doc_id, text in texts.items()
    )


def test_language_identification_is_accurate_on_held_out_data(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    predictions = dict(
        rows(
            jobs.languages(spark, sample_dir).filter("held_out"), "doc_id", "lang_pred"
        )
    )
    assert predictions.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()]) > 0.97
    )


def test_toxicity_classifier_is_accurate_on_held_out_data(spark, data_root):
    labels = column(f"{data_root}/sf0.1", "labels", "toxic")
    scored_df = jobs.toxicity(spark, f"{data_root}/sf0.1").filter("held_out")
    predictions = dict(rows(scored_df, "doc_id", "predicted"))
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions)
    clean_preds, toxic_preds = (
        [predictions[doc_id] for doc_id in predictions if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.01 and np.mean(toxic_preds) > 0.9


def test_nearest_neighbour_search_has_high_recall(spark, data_root):
    embeddings = column(f"{data_root}/sf0.1", "embeddings", "embedding")
    ids, vectors = np.array(list(embeddings)), np.array(list(embeddings.values()))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (ids[query], ids[row])
        for query in np.flatnonzero(ids % 50 == 0)
        for row in np.argsort(-vectors @ vectors[query])[1:6]
    }
    actual = set(
        rows(jobs.neighbours(spark, f"{data_root}/sf0.1"), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
