"""Classify a new crawl's URLs using path templates learned from an earlier crawl.

The stored output of ``learn_templates`` defines each host's path tree. All new URLs traverse it
together, one level at a time: a segment follows the branch it was merged into, or falls back to the
wildcard. Only distinct path shapes are processed, and each step is a salted equi-join in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

from muster.llm.urls import (
    WILDCARD,
    Rule,
    TreeSettings,
    parse_host_and_path,
    classify_urls,
    get_path_shape,
)
from muster.operators.skew import salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)


def filter_new_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Like ``filter_urls`` without labels, using ``templates`` learned with the same ``settings``.

    A URL seen in training gets the same result as it did then. A URL with an unknown host or branch
    gets the prior purity, so only a rule can block it; with no templates, this applies to all URLs.
    Null, empty, long and duplicate URLs and column name collisions are handled as in
    ``filter_urls``. Each verdict is independent of the other new pages.
    """
    host, path = parse_host_and_path("url")
    shapes = pages.select(
        host, get_path_shape(path, settings).alias("shape")
    ).distinct()
    shapes_at_root = shapes.withColumn("template", col("host"))
    frontier = materialize(shapes_at_root, "url-shapes", levels=F.max(size("shape")))
    branches = _extract_named_branches(templates, settings)
    for level in range(get_observed_metrics(frontier)["levels"] or 0):
        frontier = _descend_one_level(frontier, branches, level)

    purities = templates.select("template", "purity", "rejected").distinct()
    scored_shapes = salted_join(frontier, purities, ["template"], "left")
    scored_shapes = materialize(
        scored_shapes.fillna({"purity": settings.prior}), "url-templates"
    )
    release_materialized(frontier, branches)
    return classify_urls(pages, scored_shapes, rules, settings)


def _extract_named_branches(templates: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the non-wildcard branch ``name`` per ``level``, parent ``template`` and ``segment``."""
    # Limit the split because the last level can itself contain slashes.
    names = split("template", "/", settings.depth + 1).alias("names")
    branches = templates.select(
        names, posexplode("shape").alias("level", "segment")
    ).selectExpr(
        "level",
        "array_join(slice(names, 1, level + 1), '/') AS template",
        "segment",
        "names[level + 1] AS name",
    )
    return materialize(
        branches.filter(col("name") != WILDCARD).distinct(), "url-branches"
    )


def _descend_one_level(
    frontier: DataFrame, branches: DataFrame, level: int
) -> DataFrame:
    with_segment = frontier.withColumn("segment", get("shape", level))
    level_branches = branches.filter(col("level") == level).drop("level")
    joined = salted_join(with_segment, level_branches, ["template", "segment"], "left")
    branch_name = when(col("segment").isNotNull(), coalesce("name", lit(WILDCARD)))
    extended = joined.withColumn("template", concat_ws("/", "template", branch_name))
    next_frontier = materialize(extended.select(frontier.columns), "url-shapes")
    release_materialized(frontier)
    return next_frontier
