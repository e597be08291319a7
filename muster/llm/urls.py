"""URL filtering with manual rules and a tree of path templates learned from labelled URLs.

Each host has a prefix tree with one level per path segment. The trees are built top-down, one
level at a time and for all hosts at once:

1. Numbers and long hexadecimal ids within a segment are replaced with ``{n}`` and ``{id}``.
2. Segments with few pages under them are treated as variable and become the wildcard ``*``.
3. A branch whose labels do not differ significantly from its siblings' is also merged into the
   wildcard. Branches that do differ are merged with those that have a similar bad-label rate.
   Merging pools their subtrees, which reveals patterns too sparse to detect in a single branch.

A template is rejected if its *purity* (smoothed bad-label rate) reaches a threshold. Everything
runs in Spark SQL. Hosts and branches only go through partial aggregations and salted joins, so
even a host with a third of all pages is never shuffled to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from muster.llm.corpus import require, sanitize_text
from muster.operators.skew import find_hot_groups, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Characters reserved by the template syntax, mapped to their percent-encoding.
_RESERVED_CHAR_ESCAPES = {"*": "%2A", "{": "%7B", "|": "%7C"}
_HEX_ID_PATTERN = (
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{24,}"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")
# Significantly different branches are merged if their bad-label rates fall in the same band.
_NUM_BANDS = 5
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        require(self.verdict in (ALLOW, BLOCK), f"a verdict is {ALLOW} or {BLOCK}")
        require(
            bool(self.host) and self.host == self.host.lower(),
            "give a host in lower case",
        )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring templates.

    Attributes:
        min_pages: Segments with fewer distinct pages under them become wildcards.
        min_labels: Branches with fewer labels are not tested, and therefore never merged.
        max_z: Two-proportion z-score above which branches are considered different.
        depth: Maximum tree depth. The last level holds the remainder of a longer path.
        prior: Purity of a template with no labels.
        prior_weight: Weight of the prior, as a pseudo-count of labels.
        min_purity: Purity at or above which a template is rejected.
    """

    min_pages: int = 5
    min_labels: int = 5
    max_z: float = 3.0
    depth: int = 6
    prior: float = 0.5
    prior_weight: float = 2.0
    min_purity: float = 0.9

    def __post_init__(self) -> None:
        values = (
            self.min_pages,
            self.min_labels,
            self.max_z,
            self.depth,
            self.prior_weight,
        )
        require(
            min(values) > 0, "counts, depth, max_z and prior_weight must be positive"
        )
        require(
            0 <= self.prior < self.min_purity <= 1, "min_purity must exceed the prior"
        )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url`` in ``pages`` by its longest matching rule, or else by its template.

    Adds ``host``, ``path``, ``rule`` (nullable), ``verdict``, ``template`` and ``purity``,
    replacing any columns with these names. All rows are kept, including duplicates. URLs that are
    null or lack ``://`` get an empty host and path and share one template. Long URLs are not
    truncated. See ``learn_templates`` for ``labels``; with no labels, only rules can block a URL.
    """
    return classify_urls(
        pages, learn_templates(pages, labels, settings), rules, settings
    )


def classify_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify URLs as ``filter_urls`` does, using ``templates`` for their hosts and shapes."""
    host, path = parse_host_and_path("url")
    join_keys = ["host", "shape"]
    shape = get_path_shape(path, settings).alias("shape")
    parsed = pages.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("page"), host, path, shape
    )
    joined = salted_join(parsed, templates.drop(*_COUNT_COLUMNS), join_keys, "left")
    rule_match = match_longest_rule(col("host"), col("path"), rules)
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    columns = {
        "rule": rule_match["rule"],
        "verdict": coalesce(rule_match["verdict"], template_verdict),
    }
    return joined.withColumns(columns).select("page.*", *_ADDED_COLUMNS)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ``host`` (ASCII-lowercased) and ``path`` that follow the first ``://``."""
    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none match.

    Ties are broken by the longer host, then in favour of the blocking rule.
    """
    sorted_rules = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )
    rule_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted_rules:
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        rule_match = rule_match.when(rule.fits(host, path), outcome)
    return rule_match


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ``template`` and its statistics for each ``host`` and path ``shape``.

    The statistics are the ``pages``, ``labelled`` and ``bad`` counts, the ``purity`` and the
    ``rejected`` flag. ``labels`` has ``url`` and the boolean ``bad``, and may contain URLs that
    are not in ``pages``. URLs are deduplicated by host and path, ignoring the query string.
    A page is bad if any of its labels is bad. Null labels are ignored.
    """
    leaves = _build_leaves(pages, labels, settings)
    for level in range(get_observed_metrics(leaves)["levels"] or 0):
        leaves = _extend_templates(leaves, level, settings)
    prior_bad = settings.prior * settings.prior_weight
    purity = (col("bad") + prior_bad) / (col("labelled") + settings.prior_weight)
    totals = _sum_counts(leaves, "template").withColumn("purity", purity)
    hot_groups = find_hot_groups(leaves, ["template"])
    scored = salted_join(
        leaves.drop(*_COUNT_COLUMNS), totals, ["template"], hot=hot_groups
    )
    scored = scored.withColumn("rejected", col("purity") >= settings.min_purity)
    templates = materialize(scored, "url-templates")
    release_materialized(leaves)
    return templates


def get_path_shape(path: Column, settings: TreeSettings) -> Column:
    """Split a path into segments, replacing ids and numbers with placeholders."""
    for character, escaped in _RESERVED_CHAR_ESCAPES.items():
        path = replace(path, lit(character), lit(escaped))
    # Do not match the digits of a percent-encoded byte as a number.
    number_pattern = "(?<!%)(?<!%[0-9a-fA-F])[0-9]+"
    normalized = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), number_pattern, "{n}"
    )
    return F.slice(split(normalized, "/", settings.depth + 1), 2, settings.depth)


def _build_leaves(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Aggregate counts per ``host`` and ``shape``, initializing ``template`` to the host."""
    url_labels = labels.select("url", col("bad").cast("boolean"))
    urls = pages.select("url").unionByName(url_labels, allowMissingColumns=True)
    leaves = (
        urls.groupBy(*parse_host_and_path("url"))
        .agg(F.max("bad").alias("bad"))
        .groupBy("host", get_path_shape(col("path"), settings).alias("shape"))
        .agg(
            count("*").alias("pages"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        .withColumn("template", col("host"))
    )
    return materialize(leaves, "url-leaves", levels=F.max(size("shape")))


def _extend_templates(
    leaves: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the branch name of each leaf's segment at ``level`` to its ``template``."""
    branch_keys = ["template", "segment"]
    segmented = leaves.withColumn("segment", get("shape", level))
    active_leaves = segmented.filter("segment IS NOT NULL")
    branches = materialize(_sum_counts(active_leaves, *branch_keys), "url-branches")
    branch_names = _assign_branch_names(branches, settings)
    joined = salted_join(active_leaves, branch_names, branch_keys, "left")
    next_template = concat_ws("/", "template", coalesce("name", lit(WILDCARD)))
    extended_leaves = joined.withColumn("template", next_template).select(
        leaves.columns
    )
    completed_leaves = leaves.filter(size("shape") <= level)
    next_leaves = materialize(
        extended_leaves.unionByName(completed_leaves), "url-leaves"
    )
    release_materialized(leaves, branches, branch_names)
    return next_leaves


def _assign_branch_names(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branch ``name`` of each non-wildcard ``segment`` under a ``template``."""
    parent_totals = _sum_counts(branches, "template").selectExpr(
        "template", "labelled AS all_labelled", "bad AS all_bad"
    )
    frequent = branches.filter(col("pages") >= settings.min_pages)
    with_totals = salted_join(
        frequent,
        parent_totals,
        ["template"],
        hot=find_hot_groups(branches, ["template"]),
    )

    branch_labels = col("labelled")
    sibling_labels = col("all_labelled") - col("labelled")
    bad_rate = try_divide("bad", branch_labels)
    pooled_rate = try_divide("all_bad", "all_labelled")
    rate_diff = bad_rate - try_divide(col("all_bad") - col("bad"), sibling_labels)
    size_factor = try_divide(lit(1), branch_labels) + try_divide(lit(1), sibling_labels)
    is_significant = (
        rate_diff * rate_diff
        > settings.max_z**2 * pooled_rate * (1 - pooled_rate) * size_factor
    )
    is_testable = (branch_labels >= settings.min_labels) & (
        sibling_labels >= settings.min_labels
    )
    band = when(is_testable, least(floor(bad_rate * _NUM_BANDS), lit(_NUM_BANDS - 1)))
    non_wildcard = with_totals.filter(~is_testable | is_significant).withColumn(
        "band", band
    )
    non_wildcard = materialize(
        non_wildcard.select("template", "segment", "band"), "url-distinct"
    )

    first = F.min("segment")
    last = F.max("segment")
    segment_count = count("*")
    merged_name = concat(first, when(segment_count > 2, "|...|").otherwise("|"), last)
    bands = non_wildcard.dropna().groupBy("template", "band")
    band_names = bands.agg(when(segment_count > 1, merged_name).alias("name"))
    joined = salted_join(non_wildcard, band_names, ["template", "band"], "left")
    branch_names = joined.select(
        "template", "segment", coalesce("name", "segment").alias("name")
    )
    branch_names = materialize(branch_names, "url-names")
    release_materialized(non_wildcard)
    return branch_names


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
