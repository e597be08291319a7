"""Tests for pairing each document with its successor across partitions. All texts are synthetic."""

import random

import pytest

from muster.llm.successors import with_next_text
from tests.llm.support import documents, with_conflicting_columns
from tests.support import rows


@pytest.mark.parametrize(
    "count, partitions", [(0, 4), (1, 4), (300, 1), (300, 37), (5, 64)]
)
def test_next_text_follows_id_order_and_wraps_around(spark, count, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    ids = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-999, 999), 298)][:count]
    sorted_ids = sorted(ids)
    expected = [
        (n, str(n), str(next_id))
        for n, next_id in zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
    ]
    assert rows(with_next_text(documents(session, [*map(str, ids)], ids))) == expected


def test_handles_nulls_duplicate_ids_and_long_texts(spark):
    long_text = "word " * 400_000
    docs = documents(
        spark, [None, "a", long_text, long_text, "lost"], [1, 2, 2, 2, None]
    )
    paired = with_next_text(
        with_conflicting_columns(docs, "arc", "is_guest", "next_text")
    )
    assert rows(paired) == [(1, "", long_text), (2, long_text, "")]
