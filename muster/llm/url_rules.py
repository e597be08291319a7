"""Apply URL rules from a table, such as a blocklist with millions of hosts and paths.

To avoid a cross join, each URL first looks up its host suffixes to find which path lengths have
rules, then looks up its own path prefixes of those lengths. Both lookups are salted equi-joins in
Spark SQL, so hot keys such as ``com`` or a host with most of the rules do not cause skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    size,
    split,
    struct,
    translate,
)

from muster.llm.corpus import require
from muster.llm.urls import ALLOW, BLOCK
from muster.operators.skew import salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

_URL_KEY = ["host", "path"]


def apply_rule_table(classified_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Override the output of ``filter_urls`` with ``rules`` (``verdict``, ``host``, ``path``).

    Matching and tie-breaking follow ``match_longest_rule``. A matching rule replaces ``rule`` and
    ``verdict``. All rows, including duplicates, and all other columns are preserved; an empty rule
    table changes nothing. Rule hosts are case-insensitive, and a null path defaults to ``/``. The
    table is rejected if any rule lacks a host or a valid verdict, since that rule would silently
    block nothing.
    """
    rules = _validate_rules(rules)
    best_matches = _match_rules(classified_urls.select(_URL_KEY).distinct(), rules)
    release_materialized(rules)
    nested_pages = classified_urls.select(struct("*").alias("page"), *_URL_KEY)
    page = col("page")
    for name in ("rule", "verdict"):
        page = page.withField(name, coalesce(name, f"page.{name}"))
    return (
        salted_join(nested_pages, best_matches, _URL_KEY, "left")
        .select(page.alias("page"))
        .select("page.*")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate the rules and materialize one ``verdict`` per ``domain`` and ``prefix``.

    The ``deepest`` metric records the maximum number of labels in a domain.
    """
    domain = translate("host", ascii_uppercase, ascii_lowercase).alias("domain")
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    deduplicated = rules.groupBy(
        domain, coalesce("path", lit("/")).alias("prefix")
    ).agg(
        F.max("verdict").alias("verdict"),
        count_if(~is_valid.eqNullSafe(True)).alias("malformed"),
    )
    max_depth = F.max(size(split("domain", r"\.")))
    materialized = materialize(
        deduplicated, "url-rules", deepest=max_depth, malformed=F.sum("malformed")
    )
    num_malformed = get_observed_metrics(materialized)["malformed"]
    require(
        not num_malformed,
        f"{num_malformed} rules lack a host or a verdict of {ALLOW} or {BLOCK}",
    )
    return materialized


def _match_rules(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` per matched ``host`` and ``path``."""
    depth = least(
        size(split("host", r"\.")), lit(get_observed_metrics(rules)["deepest"] or 1)
    )
    suffixes = expr(
        "transform(sequence(1, depth), n -> substring_index(host, '.', -n))"
    )
    domains = url_keys.withColumn("depth", depth).select(
        *_URL_KEY, explode(suffixes).alias("domain")
    )
    domains = materialize(domains, "url-domains")

    lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = salted_join(domains, lengths, ["domain"]).filter(
        col("length") <= length("path")
    )
    prefixes = materialize(
        candidates.withColumn("prefix", left("path", "length")), "url-prefixes"
    )

    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    matches = salted_join(prefixes, rules, ["domain", "prefix"])
    best_matches = matches.groupBy(_URL_KEY).agg(F.max(precedence).alias("best"))
    verdicts = materialize(
        best_matches.select(*_URL_KEY, "best.rule", "best.verdict"), "url-rulings"
    )
    release_materialized(domains, prefixes)
    return verdicts
