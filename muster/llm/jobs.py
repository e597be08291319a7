"""Predefined corpus jobs. Each applies one operator to a full table with fixed settings.

``folder`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``pages`` (page_id,
url, html). Vocabulary files are loaded from ``tokenizer_dir``, falling back to the directory set
in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from muster.llm.corpus import read_table, sanitize_text
from muster.llm.language import fit_languages, identify_languages
from muster.llm.licenses import scan_licenses
from muster.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from muster.llm.neighbours import build_index, find_nearest_neighbours
from muster.llm.packing import split_into_pieces, place_pieces
from muster.llm.repeats import remove_repeats
from muster.llm.search import Bm25, build_term_index, search
from muster.llm.sentence_pieces import encode_and_decode
from muster.llm.token_counts import count_tokens
from muster.llm.tokens import resolve_tokenizer_path
from muster.llm.toxicity import fit_toxicity, score_toxicity
from muster.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    parse_host_and_path,
    match_longest_rule,
)

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKEN_LIMIT = 512
REPEAT_WORDS = 35
SEARCH_RELAXATION = 3.0
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Pages with fewer characters than this after stripping HTML tags count as thin content.
THIN_PAGE_THRESHOLD = 300


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return place_pieces(checksummed, SEQUENCE_TOKENS)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for licence notices."""
    return scan_licenses(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents sharing at least 80% of their four-word shingles and pick one to keep."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words=4, threshold=0.8)
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the text round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = encode_and_decode(read_table(spark, folder, "documents"), model_path)
    return docs.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == sanitize_text()).alias("round_trip"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter("vec_id % 50 = 0")
    return find_nearest_neighbours(build_index(vectors), queries, 5, SEARCH_RELAXATION)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans and return word counts and a hash of the remaining text."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), REPEAT_WORDS)
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents per benchmark item as candidates for contamination checks."""
    index = build_term_index(read_table(spark, folder, "documents"))
    return search(index, read_table(spark, folder, "benchmark"), 20, Bm25(k1=12, b=25))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    Templates are trained on the rule verdicts. Where no rule matches, thin pages are labelled bad.
    """
    pages = read_table(spark, folder, "pages")
    is_blocked = (
        match_longest_rule(*parse_host_and_path("url"), URL_RULES)["verdict"] == BLOCK
    )
    is_thin = length(regexp_replace("html", "<[^<>]*+>", "")) < THIN_PAGE_THRESHOLD
    labels = pages.select("url", coalesce(is_blocked, is_thin).alias("bad"))
    return filter_urls(pages.select("page_id", "url"), labels, URL_RULES).drop("url")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
