"""Tests that skew handling redistributes hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, xxhash64

from muster.operators import skew
from muster.storage.scratch import materialize
from tests.support import make_df, rows


@pytest.fixture
def lopsided(strained):
    """Build skewed data: a hot key, a hot null key, a hot group of duplicates and small groups."""
    rng = random.Random(3)
    keys = ["hot"] * 600 + [None] * 300 + [f"k{n % 60}" for n in range(300)]
    records = [(key, rng.choice([None, *range(50)]), n) for n, key in enumerate(keys)]
    records += [("copies", 1, 1)] * 400
    rng.shuffle(records)
    df = make_df(strained, "key string, rank int, amount int", records)
    return materialize(df.repartition(4), "lopsided")


def test_find_hot_groups_returns_only_large_groups(lopsided):
    keys_by_hash = dict(lopsided.select(xxhash64("key"), "key").collect())
    assert {keys_by_hash[h] for h in skew.find_hot_groups(lopsided, ["key"])} == {
        "hot",
        None,
        "copies",
    }


def test_row_numbers_and_running_totals_match_window_functions(lopsided):
    order_by = ["rank", desc("amount")]
    window = Window.partitionBy("key").orderBy(asc_nulls_last("rank"), desc("amount"))
    running_total = F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

    numbered_df = skew.number_rows(lopsided, ["key"], order_by, "n")
    assert rows(numbered_df) == rows(
        lopsided.withColumn("n", row_number().over(window))
    )
    totals_df = skew.running_totals(lopsided, ["key"], order_by, {"n": col("amount")})
    assert rows(totals_df) == rows(lopsided.withColumn("n", running_total))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    labels = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("absent", "e")]
    lookup_df = make_df(lopsided.sparkSession, "key string, label string", labels)
    expected = rows(lopsided.join(lookup_df, "key", how))
    assert rows(skew.salted_join(lopsided, lookup_df, ["key"], how)) == expected


def test_salting_splits_all_hot_groups_including_duplicate_rows(lopsided):
    salted_df, _, keys = skew.salt_hot_keys(
        lopsided, lopsided, ["key"], skew.find_hot_groups(lopsided, ["key"])
    )
    max_sizes = dict(
        salted_df.groupBy(keys).count().groupBy("key").max("count").collect()
    )
    assert max_sizes["hot"] < 80 and max_sizes[None] < 80 and max_sizes["copies"] < 300


def test_first_per_group_applies_limit_before_shuffle(lopsided, capsys):
    skew.first_per_group(lopsided, ["key"], ["rank"]).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in pre_shuffle_plan
