"""Tests for each pipeline stage on a synthetic corpus. "grobnik" is a placeholder insult."""

import random
from collections import Counter

import corpus_pipeline
from muster.llm.jobs import BYTE_BPE
from muster.storage.scratch import materialize
from tests.llm.support import (
    documents,
    reference_encoder,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def write_corpus(spark, data_dir, texts, labels, ids=None):
    langs = ["aa" if (text or "").isascii() else None for text in texts]
    docs = documents(spark, texts, ids, lang=langs).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    docs = with_conflicting_columns(
        docs, "source", "score", "rejected", "document", "n_removed", "length"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path, capsys):
    rng = random.Random(1)
    clean = [random_words(rng, 150) for _ in range(100)]
    toxic = [
        f"{random_words(rng, 40)} grobnik {random_words(rng, 40)} grobnik"
        for _ in range(40)
    ]
    passage = random_words(rng, 60)
    prefix = random_words(rng, 80)
    unknown_language = [None, "", "1 2 3", random_words(rng, 100, "αβγδεζ")]
    near_duplicates = [clean[0], clean[1].upper(), clean[2] + " more"]
    substring_duplicates = [f"{prefix}\n{passage}", passage]
    texts = [*clean, *toxic, *unknown_language, *near_duplicates, *substring_duplicates]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 135)]
    docs = source = write_corpus(
        spark, tmp_path, [*texts, clean[3]], labels, [*range(149), 3]
    )

    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = stage(spark, docs, str(tmp_path))
        filtered.explain()
        assert (
            capsys.readouterr().out.count("EvalPython") <= 1
        ), "a text is processed twice"
        before, docs = docs, materialize(filtered, name)
        assert docs.dtypes == source.dtypes
        removed[name] = {
            n for (n,) in set(rows(before, "doc_id")) - set(rows(docs, "doc_id"))
        }
    assert removed == {
        "toxicity": set(range(100, 140)),
        "language_id": {140, 141, 142, 143},
        "near_dedup": {144, 145, 146},
        "substring_dedup": {148},
    }
    expected = [*enumerate(clean), (147, f"{prefix}\n")]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected
    ]
    assert set(rows(docs, "score", "rejected", "document", "n_removed")) == {
        ("theirs",) * 4
    }

    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert set(rows(packed, "doc_id")) == set(rows(docs, "doc_id"))


def test_each_stage_handles_null_empty_duplicate_and_long_texts(spark, tmp_path):
    rng = random.Random(2)
    regular_texts = [random_words(rng, 150) for _ in range(30)]
    long_text = random_words(rng, 120_000)
    texts = [
        None,
        "",
        " \n",
        None,
        long_text,
        regular_texts[0],
        regular_texts[1],
        *regular_texts,
    ]
    ids = [0, 1, 2, 3, 4, 7, None, *range(7, 37)]
    docs = write_corpus(spark, tmp_path, texts, [(n, 0) for n in range(37)], ids)
    input_rows = rows(docs, "doc_id", "text")
    distinct_rows = [row for row in dict.fromkeys(input_rows) if row[0] is not None]

    def run_stage(stage, *columns):
        return rows(stage(spark, docs, str(tmp_path)), "doc_id", *columns)

    assert run_stage(corpus_pipeline.drop_toxic, "text") == input_rows
    non_blank_rows = [(n, text) for n, text in input_rows if (text or "").strip()]
    assert run_stage(corpus_pipeline.drop_unknown_languages, "text") == non_blank_rows
    assert run_stage(corpus_pipeline.drop_copies, "text") == distinct_rows
    assert run_stage(corpus_pipeline.cut_repeats, "text") == distinct_rows

    token_counts = Counter()
    encode = reference_encoder(BYTE_BPE)
    for n, length in run_stage(corpus_pipeline.pack, "length"):
        token_counts[n] += length
    assert token_counts == {n: len(encode(text)) + 1 for n, text in distinct_rows}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
