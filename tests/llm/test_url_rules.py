"""Tests for URL rule tables against brute-force matching in Python. All URLs are synthetic."""

import random

import pytest

from muster import InvalidSetting
from muster.llm.url_rules import apply_rule_table
from muster.llm.urls import ALLOW, BLOCK, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

VERDICTS_SCHEMA = "id bigint, host string, path string, rule string, verdict string"
RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_match(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (ALLOW, None)


def test_lookups_match_brute_force(either):
    rng = random.Random(1)

    def make_url_parts(n_labels, n_chars):
        host = ".".join(
            [
                *rng.choices(["a", "b", "ab", ""], k=n_labels),
                rng.choice(["x", "x", "y"]),
            ]
        )
        return host, "/" + "".join(rng.choices("pé😀/", k=n_chars))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *make_url_parts(n % 3, 1 + n % 4))
        for n in range(150)
    ]
    urls = [make_url_parts(rng.randrange(5), rng.randrange(7)) for _ in range(1000)]
    urls += [rules[0][1:]] * 500 + [("", "")]
    verdicts = make_df(
        either, VERDICTS_SCHEMA, [(n, *url, None, ALLOW) for n, url in enumerate(urls)]
    )
    actual = rows(
        apply_rule_table(verdicts, make_df(either, RULES_SCHEMA, rules)),
        "id",
        "verdict",
        "rule",
    )
    assert sorted(actual) == [
        (n, *brute_force_match(*url, rules)) for n, url in enumerate(urls)
    ]


def test_rules_override_templates_and_preserve_unmatched_rows(spark):
    long_url = "x://tie.test/" + "a" * 200_000
    label_rows = [(f"x://spam.test/{n}", True) for n in range(20)] + [
        (None, None),
        (long_url, None),
    ]
    labels = make_df(spark, "url string, bad boolean", label_rows)
    verdicts = filter_urls(
        with_conflicting_columns(labels, "page", "domain", "best"), labels
    )
    rules = [
        (ALLOW, "Spam.TEST", "/7"),
        (ALLOW, "tie.test", "/"),
        (BLOCK, "tie.test", None),
    ]
    updated = apply_rule_table(verdicts, make_df(spark, RULES_SCHEMA, rules * 2))
    assert updated.columns == verdicts.columns and updated.count() == len(label_rows)
    assert set(rows(updated.exceptAll(verdicts), "url", "rule", "verdict")) == {
        ("x://spam.test/7", "spam.test/7", ALLOW),
        (long_url, "tie.test/", BLOCK),
    }


def test_handles_empty_rules_or_verdicts(spark):
    verdicts = make_df(spark, VERDICTS_SCHEMA, [(1, "a.test", "/", None, BLOCK)] * 2)
    rules = make_df(spark, RULES_SCHEMA, [(ALLOW, "test", "/")])
    assert rows(apply_rule_table(verdicts, make_df(spark, RULES_SCHEMA, []))) == rows(
        verdicts
    )
    assert rows(apply_rule_table(make_df(spark, VERDICTS_SCHEMA, []), rules)) == []


@pytest.mark.parametrize(
    "rule", [("maybe", "test"), (None, "test"), (BLOCK, ""), (BLOCK, None)]
)
def test_rejects_table_with_malformed_rule(spark, rule):
    with pytest.raises(InvalidSetting):
        apply_rule_table(
            make_df(spark, VERDICTS_SCHEMA, []),
            make_df(spark, RULES_SCHEMA, [(*rule, "/")]),
        )
