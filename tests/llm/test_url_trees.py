"""Tests for applying stored path templates to unseen URLs. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from muster.llm.url_trees import filter_new_urls
from muster.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    classify_urls,
    learn_templates,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

SETTINGS = TreeSettings(depth=2)
BAD_SECTIONS = {"big.test": ("ads", "buy", "tag"), "small.test": ("news",)}


def generate_labeled_urls(seed, size):
    """Yield ``(url, is_bad)`` pairs with one to three path segments, labeled by BAD_SECTIONS."""
    rng = random.Random(seed)
    for host in rng.choices(list(BAD_SECTIONS), (3, 1), k=size):
        section = rng.choice(["ads", "blog", "buy", "help", "news", "tag"])
        slug = "".join(rng.choices("wxyz", k=9))
        number = rng.randrange(10**6)
        suffix = rng.choice(
            ["", f"/{slug}", f"/{number}", f"/page/{number}", f"/{slug}/{number}"]
        )
        yield f"http://{host}/{section}{suffix}", section in BAD_SECTIONS[host]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    labels = make_df(
        spark, "url string, bad boolean", list(generate_labeled_urls(1, 3000))
    )
    path = str(tmp_path_factory.mktemp("tree") / "templates")
    learn_templates(labels, labels, SETTINGS).write.parquet(path)
    return path


def test_preserves_training_results_and_classifies_held_out_urls(strained, stored):
    train = dict(generate_labeled_urls(1, 3000))
    held_out = dict(generate_labeled_urls(2, 1000))
    pages = make_df(
        strained, "url string, bad boolean", list((train | held_out).items())
    )
    templates = strained.read.parquet(stored)
    actual = filter_new_urls(pages, templates, settings=SETTINGS).collect()
    baseline = classify_urls(pages, templates, settings=SETTINGS).collect()
    assert {row for row in baseline if row.url in train} < set(actual)
    unseen = [row for row in actual if row.url not in train]
    assert len(unseen) > 700 and all(
        (row.verdict == BLOCK) == row.bad for row in unseen
    )


def test_unmatched_urls_use_prior_and_plan_has_no_python_udfs(
    spark, stored, monkeypatch, capsys
):
    cases = {
        None: (None, ALLOW, "", 0.5),
        "": (None, ALLOW, "", 0.5),
        "x://big.test/shop/1": (None, ALLOW, "big.test/*/*", 0.5),
        "x://new.test/ads/" + "a/" * 100_000: (None, ALLOW, "new.test/*/*", 0.5),
        "x://spam.test/1": ("spam.test/", BLOCK, "spam.test/*", 0.5),
    }
    pages = make_df(spark, "url string", list(zip(cases)) * 2)
    pages = with_conflicting_columns(pages, "template", "shape", "segment")
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda w, p: w._df.explain() or write(w, p)
    )
    df = filter_new_urls(
        pages, spark.read.parquet(stored), [Rule(BLOCK, "spam.test")], SETTINGS
    )
    expected = [
        (url, "theirs", *result) for url, result in cases.items() for _ in range(2)
    ]
    assert rows(df, "url", "shape", "rule", "verdict", "template", "purity") == expected
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_pages_or_templates(spark, stored):
    pages = make_df(spark, "url string", [("x://a.test",)])
    templates = spark.read.parquet(stored)
    assert filter_new_urls(pages.limit(0), templates, settings=SETTINGS).isEmpty()
    assert rows(filter_new_urls(pages, templates.limit(0)), "verdict", "purity") == [
        (ALLOW, 0.5)
    ]
