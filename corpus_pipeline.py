"""Convert raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id,
toxic) as Parquet. Each stage consumes the previous stage's output, and all but the last preserve
the input columns, regardless of their names. Texts are never truncated, and an empty input
produces an empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from muster import build_session, release_scratch
from muster.llm.corpus import read_table
from muster.llm.jobs import BYTE_BPE, END_ID, REPEAT_WORDS, SEQUENCE_TOKENS
from muster.llm.language import fit_languages, identify_languages
from muster.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from muster.llm.packing import pack_documents
from muster.llm.repeats import remove_repeats
from muster.llm.tokens import resolve_tokenizer_path
from muster.llm.toxicity import fit_toxicity, score_toxicity
from muster.storage.scratch import release_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Each row is scored independently on its full text, so duplicate rows get the same prediction.
    Null text is treated as empty. A document with conflicting labels counts as toxic in training.
    If there are no labels, all documents are kept.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_metadata(
        score_toxicity(_pack_metadata(docs), model).filter("predicted = 0")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are too distant from every corpus language.

    This includes null and empty texts. Each row is classified independently on its full text,
    even if ``lang`` is missing. If two languages tie, the row is checked against the first.
    """
    identified_df = identify_languages(_pack_metadata(docs), fit_languages(docs))
    return _unpack_metadata(identified_df.filter("NOT rejected"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the first of each group.

    Texts without words are all kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated passages, and drop documents that lose all their words as a result.

    Every occurrence is removed, so no tie-breaking is needed. Other texts are unchanged, including
    null and empty ones. Ids are handled as in ``drop_copies``.
    """
    deduped_df = remove_repeats(_pack_metadata(docs), REPEAT_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return _unpack_metadata(deduped_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a training sequence.

    Token ids are 16-bit integers. A null or empty text yields one chunk containing only the end
    token. Document ids are handled as in ``drop_copies``.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS, END_ID, id_bytes=2
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet between stages."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_df is not source_df:
            release_materialized(previous_df)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest in a ``document`` struct to avoid name collisions."""
    metadata = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", metadata.alias("document"))


def _unpack_metadata(packed_df: DataFrame) -> DataFrame:
    """Restore the columns passed to ``_pack_metadata``, using the current ``text`` value."""
    document = col("document").withField("text", col("text"))
    return packed_df.select(document.alias("document")).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
