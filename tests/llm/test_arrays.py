"""Test that batch helpers match processing each text individually. All texts are synthetic."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import arrays
from muster.llm.corpus import select_id_and_text, deduplicate_by_id
from muster.llm.sieve import find_records_with_shared_key
from tests.llm.support import documents, words_of
from tests.support import make_df, rows

TEXTS = st.lists(st.none() | st.text("ab é\0\n\t ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_are_independent_of_adjacent_texts(texts):
    spans = arrays.WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = [spans.spelled(i, i + 1).decode() for i in range(len(spans.starts))]
    assert words == [word for text in texts for word in words_of(text)]
    assert spans.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(words)) == len(set(spans.hashes)) == len(set(zip(words, spans.hashes)))
    )


def test_word_hashes_avoid_thue_morse_polynomial_collision():
    parity = [bin(i).count("1") % 2 for i in range(4096)]
    thue_morse_words = [
        "".join(alphabet[bit] for bit in parity) for alphabet in ("ab", "ba")
    ]
    assert len(set(arrays.WordSpans.of(pa.array(thue_morse_words)).hashes)) == 2


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert arrays.sliding_minimum(np.array(values, int), width).tolist() == expected


def test_rebatch_by_key_never_splits_a_group():
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]}).to_batches(2)
    groups = [
        table["key"].to_pylist() for table in arrays.rebatch_by_key(batches, "key")
    ]
    assert groups == [[1, 1, 1, 1, 1], [2, 3, 3, 3], [4]]


def test_finds_distinct_records_that_share_a_key(spark):
    records = [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        *((4, n) for n in range(50)),
        (2, 0),
        (3, -1),
    ]
    df = make_df(spark, "key bigint, value int", records).repartition(3)
    schema = {"key": "long", "value": "int"}
    shared_key_df = find_records_with_shared_key(
        df, schema, lambda batches: (batch.columns for batch in batches)
    )
    assert set(rows(shared_key_df)) == {
        record for record in records if record[0] in (3, 4)
    }


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = documents(
        spark, ["a", "b", "b", None, "c"], [1, 1, 1, 2, None], row=list("vwxyz")
    )
    assert rows(deduplicate_by_id(docs)) == [(1, "b", "x"), (2, None, "y")]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert rows(select_id_and_text(malformed_df)) == [(1, "a�b")]
