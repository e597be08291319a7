"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from muster.llm.tokens import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "a",
    "\0",
    "12 345 ?!",
    "  lead and trail  ",
    "It's they'll I'M we've  'd x<|endoftext|>y  <|endoftext|> <|endof",
    "a  b \n c\u0085 　 d\x1c e᠎ f",
    "Éé İ K ß 梦想 😀😀 ｆ é",
    "one\n\n\ntwo \n three\r\n",
]
_FRAGMENTS = [
    *"a e in the ing ▁ é 梦 😀 ｆ 1 23 . , ' 's - | <|endoftext|> <| \0".split(" "),
    *[" ", " ", " ", "  ", "\n", "\t", " ", " ", "\x1c"],
]


def random_fragment_texts(count, fragment_limit=30, seed=0):
    """Generate random texts by concatenating tokenizer edge-case fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def random_words(rng, num_words, alphabet="abcdefghijklmnop"):
    """Generate a string of ``num_words`` space-separated random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of ``texts`` with up to three partitions. Default ``ids`` start at 0."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def with_conflicting_columns(docs, *names):
    """Add string columns to ``docs`` that could collide with an operator's own column names."""
    return docs.selectExpr("*", *(f"'theirs' AS `{name}`" for name in names))


def reference_encoder(name):
    """Return a function that encodes text directly with the upstream tokenizer library."""
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
    return lambda text: model.encode(text or "")


def run_documents_sql(data_dir, statement):
    """Run a DuckDB statement and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], sorted(result.fetchall())
