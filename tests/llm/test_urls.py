"""Tests for URL filters against a recursive pure-Python reference tree. All URLs are synthetic."""

import random
import re
from collections import defaultdict
from uuid import UUID

import pytest
from pyspark.sql import DataFrameWriter

from muster import InvalidSetting
from muster.llm.urls import ALLOW, BLOCK, Rule, TreeSettings, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows


def run_url_filter(spark, url_labels, *columns, rules=(), settings=TreeSettings()):
    """Filter ``url_labels``, used as both pages and labels, and return ``columns`` keyed by URL."""
    labels = make_df(spark, "url string, bad boolean", list(url_labels.items()))
    results = rows(filter_urls(labels, labels, rules, settings), "url", *columns)
    assert len(results) == len(url_labels)
    return {url: tuple(values) for url, *values in results}


def labels_of(pages):
    return [bad for *_, bad in pages if bad is not None]


def build_reference_tree(template, pages, results):
    """Store a template and purity in ``results`` for each (URL, remaining segments, label) page."""
    leaves = [page for page in pages if not page[1]]
    branches = defaultdict(list)
    for url, *_ in leaves:
        results[url] = template, (sum(labels_of(leaves)) + 1) / (
            len(labels_of(leaves)) + 2
        )
    for url, segments, bad in pages:
        if segments:
            branches[segments[0]].append((url, segments[1:], bad))
    pooled = labels_of(sum(branches.values(), []))
    merged = defaultdict(list)
    for segment, branch_pages in sorted(branches.items()):
        labels = labels_of(branch_pages)
        n = len(labels)
        m = len(pooled) - len(labels)
        group = "*"
        if len(branch_pages) >= 5 and min(n, m) < 5:
            group = (segment,)
        elif len(branch_pages) >= 5:
            rate = sum(pooled) / len(pooled)
            diff = sum(labels) / n - (sum(pooled) - sum(labels)) / m
            if diff * diff > 9 * rate * (1 - rate) * (1 / n + 1 / m):
                group = min(int(sum(labels) / n * 5), 4)
        merged[group].append(segment)
    for group, names in merged.items():
        display_names = names if len(names) < 3 else [names[0], "...", names[-1]]
        name = "*" if group == "*" else "|".join(display_names)
        build_reference_tree(
            f"{template}/{name}",
            sum((branches[segment] for segment in names), []),
            results,
        )


def test_templates_and_purities_match_reference_tree(either):
    rng = random.Random(1)
    url_labels = {}
    hosts = defaultdict(dict)
    expected = {}
    bad_rates = {
        "news": 0.05,
        "blog": 0.05,
        "help": 0.4,
        "tag": 0.97,
        "ads": 0.97,
        "buy": 0.99,
    }
    for _ in range(3000):
        host = rng.choice(["big.test"] * 6 + ["mid.test", f"h{rng.randrange(20)}.test"])
        slug = "".join(rng.choices("xyzw", k=6))
        number = str(rng.randrange(10**6))
        segments = rng.choices([*bad_rates, slug, number, ""], k=rng.randrange(4))
        url = "/".join([f"http://{host}", *segments])
        bad = rng.random() < max(
            (bad_rates.get(segment, 0.3) for segment in segments), default=0
        )
        url_labels[url] = rng.choice([bad, bad, None])
        hosts[host][url] = [re.sub("[0-9]+", "{n}", segment) for segment in segments]
    for host, paths in hosts.items():
        build_reference_tree(
            host,
            [(url, segments, url_labels[url]) for url, segments in paths.items()],
            expected,
        )

    actual = run_url_filter(either, url_labels, "template", "purity", "verdict")
    assert actual == {
        u: (t, p, BLOCK if p >= 0.9 else ALLOW) for u, (t, p) in expected.items()
    }
    assert any(
        "|...|" in template and verdict == BLOCK
        for template, _, verdict in actual.values()
    )


def test_merging_sparse_branches_detects_shared_pattern(spark):
    url_labels = {}
    for shop in ("ash", "elm", "fir", "oak"):
        url_labels |= {f"http://a.test/{shop}/item/{n}": False for n in range(3)}
        url_labels |= {f"http://a.test/{shop}/cart/{n:024x}": True for n in range(3)}
    unseen = {
        f"http://a.test/yew/cart/{UUID(int=1)}": ("a.test/*/cart/{id}", BLOCK),
        "http://a.test/elm/item/77?cart=1": ("a.test/*/item/{n}", ALLOW),
        f"http://b.test/elm/cart/{0:024x}": ("b.test/*/*/*", ALLOW),
        **{
            f"http://a.test/docs/cart/{n:024x}": ("a.test/docs/cart/{id}", ALLOW)
            for n in range(5)
        },
    }
    actual = run_url_filter(
        spark, url_labels | dict.fromkeys(unseen), "template", "verdict"
    )
    assert {url: actual[url] for url in unseen} == unseen


def test_longest_matching_rule_takes_precedence_over_templates(spark):
    rules = [
        Rule(ALLOW, "com"),
        Rule(BLOCK, "shop.com", "/en/"),
        Rule(ALLOW, "www.shop.com", "/en/"),
        Rule(ALLOW, "tie.org"),
        Rule(BLOCK, "tie.org"),
    ]
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "shop.com/en/": ("", "", None, ALLOW),
        "HTTP://M.Shop.COM/en/A?u=x://y/z": (
            "m.shop.com",
            "/en/A",
            "shop.com/en/",
            BLOCK,
        ),
        "x://a.www.shop.com/en/#/b": (
            "a.www.shop.com",
            "/en/",
            "www.shop.com/en/",
            ALLOW,
        ),
        "x://myshop.com/en/": ("myshop.com", "/en/", "com/", ALLOW),
        "x://shop.com/EN/": ("shop.com", "/EN/", "com/", ALLOW),
        "x://shop.com?/en/": ("shop.com", "", None, ALLOW),
        "://É\n.com:80/a\nb": ("É\n.com:80", "/a\nb", None, ALLOW),
        "x://tie.org/"
        + "a/" * 200_000: ("tie.org", "/" + "a/" * 200_000, "tie.org/", BLOCK),
    }
    spam = {f"x://spam.{tld}/{n}": True for tld in ("com", "net") for n in range(20)}
    url_labels = dict.fromkeys(cases) | spam
    actual = run_url_filter(
        spark, url_labels, "host", "path", "rule", "verdict", rules=rules
    )
    assert {url: actual[url] for url in cases} == cases
    assert {actual[url][2:] for url in spam} == {("com/", ALLOW), (None, BLOCK)}


def test_templates_preserve_deep_paths_percent_encoding_and_literal_asterisks(spark):
    url_labels = {f"x://a.test/*/%C3%A9/deep/er/{n}": None for n in range(5)}
    actual = run_url_filter(
        spark, url_labels, "template", settings=TreeSettings(depth=3)
    )
    assert set(actual.values()) == {("a.test/%2A/%C3%A9/deep/er/{n}",)}


def test_duplicate_rows_are_preserved_but_counted_once(strained):
    pages = make_df(strained, "url string", [("x://a.test/1",)] * 100)
    pages = with_conflicting_columns(
        pages, "host", "verdict", "shape", "page"
    ).selectExpr("*", "map(1, 2) bad")
    url_labels = [
        (f"x://a.test/1?{n}", bad) for n in range(50) for bad in (True, False, None)
    ]
    actual = filter_urls(
        pages, make_df(strained, "url string, bad boolean", url_labels)
    )
    added = ("a.test", "/1", None, ALLOW, "a.test/*", 2 / 3)
    assert (
        actual.collect() == [("x://a.test/1", "theirs", "theirs", {1: 2}, *added)] * 100
    )


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    assert run_url_filter(spark, {}, "verdict") == {}
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda w, p: w._df.explain() or write(w, p)
    )
    labels = make_df(spark, "url string, bad boolean", [("x://a.test/1", True)])
    filter_urls(labels, labels).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("rule", [("maybe", "a.test"), (BLOCK, "A.test"), (BLOCK, "")])
def test_rejects_malformed_rule(rule):
    with pytest.raises(InvalidSetting):
        Rule(*rule)
