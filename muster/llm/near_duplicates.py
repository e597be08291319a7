"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by a
``MultiIndex``, and every pair within its radius is either verified on the full sets or already
connected through other verified links. Buckets are not capped, and pairs are never expanded to rows:

1. Each member of a bucket is compared with the bucket's pivot (its smallest id). This connects a
   group of near-duplicates of any size in linear time.
2. Members that are still in different components are then compared pairwise. If there are many,
   as with pages generated from one template, they are first reassigned to the much finer buckets
   of ``prefixes``, which introduce no false negatives.

Both steps work on *tiles* of bounded size, so a large bucket is spread over many tasks. Within a
tile, two rows are compared only if they differ in both ``team`` and ``component``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from muster.llm import arrays
from muster.llm.corpus import (
    find_hot_keys,
    select_id_and_text,
    deduplicate_by_id,
    require,
)
from muster.llm.minhash import PROBE_BITS, MultiIndex, compute_shingle_sets
from muster.llm.prefixes import prefix_buckets
from muster.llm.sieve import find_records_with_shared_key
from muster.llm.tasks import map_batches, short_lived_shuffles
from muster.operators.components import connected_components, label_components
from muster.operators.skew import HotGroups, get_hot_row_threshold, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)

_ANY_PROBE = -1
_TILE_SCHEMA = "tile long, team long, probe int, component long, doc_id long"
# Fixed cost per row on top of its shingles, so a block is bounded in row count as well as text size.
_ROW_WEIGHT = 1000
_PAIR_BATCH_SIZE = 4096
_MAX_FALSE_NEGATIVE_RATE = 1e-3


@dataclass(frozen=True)
class SimilaritySettings:
    """Link documents whose ``shingle_words``-gram sets reach a Jaccard similarity of ``threshold``.

    With the default index, a pair at exactly 0.8 falls outside the radius with probability below
    one in a million. A tile holds up to two blocks of about ``block_shingles`` shingles. A bucket is
    split up if more than ``max_strays`` of its members are outside its largest component. These two
    settings affect performance only, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index: MultiIndex = MultiIndex()
    block_shingles: int = 1_000_000
    max_strays: int = 32

    def __post_init__(self) -> None:
        require(
            min(self.shingle_words, self.block_shingles) > 0, "sizes must be positive"
        )
        require(0 < self.threshold <= 1, "threshold must be above 0 and at most 1")
        has_sufficient_recall = (
            self.index.miss_chance(self.threshold) < _MAX_FALSE_NEGATIVE_RATE
        )
        require(
            has_sufficient_recall,
            "the index would miss links at this threshold; use shorter chunks",
        )

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection / union`` reaches the threshold, using integer arithmetic."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * min_ratio.denominator >= union * min_ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that document.
    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words becomes a
    single shingle. Null, empty and blank texts have no shingles and never match.
    Documents are keyed by id (see the package docstring), and other columns are ignored.
    """
    return _build_duplicate_groups(
        select_id_and_text(deduplicate_by_id(docs)), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row, with all columns, per document that ``find_near_duplicate_groups`` keeps."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        _build_duplicate_groups(select_id_and_text(docs), similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    with short_lived_shuffles(texts.sparkSession):
        signatures = _compute_signatures(texts, similarity)
        canonical_docs = signatures.filter("doc_id = original AND n_shingles > 0")
        components = _find_components(canonical_docs, texts, similarity)
        component_lookup = components.toDF("original", "component_id")
        hot_keys = find_hot_keys(signatures, "original")
        joined = salted_join(
            signatures.drop("signature"),
            component_lookup,
            ["original"],
            "left",
            hot_keys,
        )
        component_id = coalesce("component_id", "original").alias("component_id")
        groups = materialize(
            joined.select("doc_id", "n_shingles", component_id), "near-duplicates"
        )
    release_materialized(signatures, components)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's ``signature`` and ``original``, the smallest id with the same shingles."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for docs in arrays.iter_text_slices(batches):
            shingle_sets = list(
                compute_shingle_sets(docs["text"], similarity.shingle_words)
            )
            digests = [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ]
            signatures = [
                similarity.index.signature(shingles) for shingles in shingle_sets
            ]
            yield [
                docs["doc_id"],
                [len(shingles) for shingles in shingle_sets],
                digests,
                signatures,
            ]

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize(map_batches(texts, schema, hash_batches), "signatures")
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    canonical_ids = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    joined = salted_join(
        sketches, canonical_ids, ["digest"], "left", find_hot_keys(sketches, "digest")
    )
    canonical_id = coalesce("first", "doc_id").alias("original")
    result = materialize(
        joined.select("doc_id", "n_shingles", "signature", canonical_id), "originals"
    )
    release_materialized(sketches)
    return result


def _find_components(
    canonical_docs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each linked ``doc_id`` with the smallest id in its connected ``component``."""
    entries = materialize(
        _find_shared_buckets(canonical_docs, similarity.index), "buckets"
    )
    hot_keys = find_hot_keys(entries, "bucket")
    pivots = entries.groupBy("bucket").agg(F.min("doc_id").alias("pivot"))
    members = salted_join(entries, pivots, ["bucket"], hot=hot_keys).filter(
        "doc_id <> pivot"
    )
    pairs = materialize(
        members.select("pivot", "doc_id", "weight").distinct(), "pivot-pairs"
    )
    candidate_ids = pairs.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    candidates = (
        canonical_docs.drop("original")
        .join(candidate_ids, "doc_id")
        .join(texts, "doc_id")
    )
    candidates = materialize(candidates, "compared")
    roots = _resolve_components(
        _find_verified_links(
            _build_pivot_tiles(pairs, similarity), candidates, similarity
        )
    )

    labelled = members.drop("pivot").join(roots, "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    labelled = materialize(labelled.withColumn("is_core", lit(True)), "members")
    release_materialized(entries, pairs)

    is_oversized = col("strays") > similarity.max_strays
    layouts = materialize(
        _plan_bucket_layouts(labelled, similarity),
        "layouts",
        crowded=count_if(is_oversized),
    )
    probe = col("bucket").bitwiseAND((1 << PROBE_BITS) - 1)
    tiles = _build_tiles(labelled, layouts.filter(~is_oversized), hot_keys, probe)
    to_release = [labelled, layouts]
    if get_observed_metrics(layouts)["crowded"]:
        hot_members = salted_join(
            labelled, layouts.filter(is_oversized), ["bucket"], hot=hot_keys
        )
        to_release.append(
            rebucketed := _rebucket_hot_members(hot_members, candidates, similarity)
        )
        prefix_layouts = _plan_bucket_layouts(rebucketed, similarity)
        prefix_hot_keys = find_hot_keys(rebucketed, "bucket")
        tiles = tiles.union(
            _build_tiles(rebucketed, prefix_layouts, prefix_hot_keys, lit(_ANY_PROBE))
        )
    components = _resolve_components(
        _find_verified_links(tiles, candidates, similarity).union(roots)
    )
    release_materialized(candidates, roots, *to_release)
    return components


def _rebucket_hot_members(
    hot_members: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Rebucket the members of all oversized buckets by their rarest shingles."""
    docs = materialize(
        hot_members.select("doc_id", "weight", "component").distinct(), "crowd"
    )
    texts = candidates.select("doc_id", "text").join(docs, "doc_id", "left_semi")
    buckets = prefix_buckets(texts, similarity.shingle_words, similarity.is_met)
    members = materialize(buckets.join(docs, "doc_id"), "regrouped")
    release_materialized(docs, buckets)
    return members


def _find_shared_buckets(canonical_docs: DataFrame, index: MultiIndex) -> DataFrame:
    """Return one row per document and ``bucket``, excluding single-document buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in arrays.iter_text_slices(batches, column="signature"):
            buckets = index.buckets(index.unpack(batch["signature"]))
            doc_columns = (
                np.repeat(batch[name], index.probes) for name in ("doc_id", "weight")
            )
            yield [buckets.ravel(), *doc_columns]

    weighted = canonical_docs.selectExpr(
        "doc_id", "signature", f"n_shingles + {_ROW_WEIGHT} AS weight"
    )
    return find_records_with_shared_key(
        weighted, {"bucket": "long", "doc_id": "long", "weight": "int"}, assign_buckets
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``links`` with the smallest id connected to it, as ``component``.

    Up to the hot-key row threshold, links are merged by union-find in a single task. Larger graphs
    use distributed connected components, with the same result.
    """
    links = materialize(links, "links")
    if get_observed_metrics(links)["rows"] <= get_hot_row_threshold(links.sparkSession):
        roots = map_batches(
            links.repartition(1), "doc_id long, component long", _union_find
        )
    else:
        labelled = label_components(
            connected_components(links), F.min("node").alias("smallest")
        )
        roots = labelled.selectExpr("node AS doc_id", "smallest AS component")
    roots = materialize(roots, "components")
    release_materialized(links)
    return roots


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for links in batches:
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    yield [list(parents), [find_root(node) for node in parents]]


def _build_pivot_tiles(pairs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build tiles that each pair a pivot with one block of the documents sharing a bucket with it."""
    block_counts = pairs.groupBy("pivot").agg(
        _count_blocks(F.sum("weight"), similarity).alias("blocks")
    )
    member_rows = salted_join(
        pairs, block_counts, ["pivot"], hot=find_hot_keys(pairs, "pivot")
    ).selectExpr(
        "pivot", "pmod(xxhash64(doc_id), blocks) AS block", "1L AS team", "doc_id"
    )
    pivot_rows = block_counts.selectExpr(
        "pivot",
        "explode(sequence(0L, blocks - 1)) AS block",
        "0L AS team",
        "pivot AS doc_id",
    )
    return member_rows.unionByName(pivot_rows).selectExpr(
        "xxhash64(pivot, block) AS tile",
        "team",
        f"{_ANY_PROBE} AS probe",
        "doc_id AS component",
        "doc_id",
    )


def _plan_bucket_layouts(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the block counts for each ``bucket`` that has more than one component.

    The ``largest`` component with a core member fills the ``own`` blocks. The remaining members,
    counted in ``strays``, go to ``mixed`` blocks if they are core and to ``fringe`` blocks otherwise.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.max("is_core").alias("has_core"),
        F.sum("weight").alias("weight"),
        F.sum(when(col("is_core"), col("weight")).otherwise(0)).alias("core"),
        count("*").alias("members"),
    )
    largest = F.max(struct("has_core", "weight", "component", "core", "members"))
    remaining = {
        name: F.sum(name) - largest[name] for name in ("weight", "core", "members")
    }
    layouts = component_stats.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        _count_blocks(largest["weight"], similarity).alias("own"),
        _count_blocks(remaining["core"], similarity).alias("mixed"),
        _count_blocks(remaining["weight"] - remaining["core"], similarity).alias(
            "fringe"
        ),
        remaining["members"].alias("strays"),
    )
    return layouts.filter("strays > 0")


def _build_tiles(
    members: DataFrame, layouts: DataFrame, hot_keys: HotGroups, probe: Column
) -> DataFrame:
    """Build tiles covering every cross-component pair in a bucket that includes a core member.

    Blocks are numbered in the order own, mixed, fringe. Own-own and fringe-fringe pairs are skipped.
    """
    own = col("own")
    mixed = col("mixed")
    fringe = col("fringe")
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    is_fringe = ~in_largest & ~col("is_core")
    block = (
        when(in_largest, pmod(doc_hash, own))
        .when(is_fringe, own + mixed + pmod(doc_hash, fringe))
        .otherwise(own + pmod(doc_hash, mixed))
    )
    last_paired_block = own + mixed + when(is_fringe, 0).otherwise(fringe) - 1
    paired_blocks = sequence(when(in_largest, own).otherwise(0), last_paired_block)
    exploded = (
        salted_join(members, layouts, ["bucket"], hot=hot_keys)
        .withColumns({"block": block, "probe": probe.cast("int")})
        .withColumn("rival", explode(paired_blocks))
    )
    return exploded.selectExpr(
        "xxhash64(probe, bucket, least(block, rival), greatest(block, rival)) AS tile",
        "if(block = rival, component, block) AS team",
        "probe",
        "component",
        "doc_id",
    )


def _count_blocks(weight: Column, similarity: SimilaritySettings) -> Column:
    return ceil(weight / similarity.block_shingles)


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified links (``a``, ``b``) between components; a tile has fewer links than rows.

    Signatures are compared first, so text is joined only to rows with a close signature match.
    """

    def join_and_partition(rows: DataFrame, details: DataFrame) -> DataFrame:
        joined = rows.join(details, "doc_id").repartition("tile")
        return joined.sortWithinPartitions("tile", "team", "doc_id")

    matches = map_batches(
        join_and_partition(tiles, candidates.drop("text")),
        _TILE_SCHEMA,
        _filter_by_signature,
        similarity,
    )
    return map_batches(
        join_and_partition(matches, candidates),
        "a long, b long",
        _verify_jaccard,
        similarity,
    )


def _filter_by_signature(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[list]:
    for rows in arrays.rebatch_by_key(batches, "tile"):
        has_match = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(
            rows, rows["component"].to_numpy(), similarity
        ):
            has_match[left] = has_match[right] = True
        matches = rows.select(["tile", "team", "probe", "component", "doc_id"]).filter(
            has_match
        )
        yield matches.columns


def _verify_jaccard(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[list]:
    for rows in arrays.rebatch_by_key(arrays.iter_text_slices(batches), "tile"):
        shingle_sets = list(
            compute_shingle_sets(
                rows["text"].combine_chunks(), similarity.shingle_words
            )
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_sets = np.split(
            encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
        )
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        components = rows["component"].to_numpy().copy()
        links = []
        for left, right in _iter_candidate_pairs(rows, components, similarity):
            starts = arrays.run_starts(left)
            for row, candidates in zip(left[starts], np.split(right, starts[1:])):
                candidates = candidates[components[candidates] != components[row]]
                if not len(candidates):
                    continue
                shingle_mask[shingle_sets[row]] = True
                hits = shingle_mask[
                    np.concatenate([shingle_sets[other] for other in candidates])
                ]
                shingle_mask[shingle_sets[row]] = False
                intersection = np.add.reduceat(
                    hits, arrays.sizes_to_offsets(sizes[candidates])[:-1], dtype=int
                )
                is_linked = similarity.is_met(
                    intersection, sizes[row] + sizes[candidates] - intersection
                )
                if to_merge := set(components[candidates[is_linked]].tolist()):
                    links += [(components[row], other) for other in to_merge]
                    components[np.isin(components, list(to_merge))] = components[row]
        yield list(np.array(links, np.int64).reshape(-1, 2).T)


def _iter_candidate_pairs(
    rows: pa.Table, components: np.ndarray, similarity: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in these tiles, a few thousand at a time.

    A pair that matches on several probes is checked only in the first probe's bucket. The caller
    may merge ``components`` in place while iterating, which skips later pairs between them.
    """
    index = similarity.index
    tiles = rows["tile"].to_numpy()
    teams = rows["team"].to_numpy()
    probes = rows["probe"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    signatures = index.unpack(rows["signature"])
    is_tile_end = np.append(tiles[1:] != tiles[:-1], True)
    right_starts = _find_run_ends(
        is_tile_end | np.append(teams[1:] != teams[:-1], True)
    )
    pair_counts = _find_run_ends(is_tile_end) - right_starts

    batch_starts = arrays.run_starts(
        arrays.sizes_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE
    )
    for batch in np.split(np.arange(len(rows)), batch_starts[1:]):
        left = np.repeat(batch, pair_counts[batch])
        right = arrays.concat_ranges(right_starts[batch], pair_counts[batch])
        a, b = sizes[left], sizes[right]
        is_candidate = components[left] != components[right]
        is_candidate &= similarity.is_met(np.minimum(a, b), np.maximum(a, b))
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = signatures.take(left, axis=0) != signatures.take(right, axis=0)
        in_radius = mismatches.sum(axis=1, dtype=np.uint16) <= index.radius
        left, right, probe = left[in_radius], right[in_radius], probes[left[in_radius]]
        matches_probe = (probe == _ANY_PROBE) | (
            probe == index.first_probe(mismatches[in_radius])
        )
        yield left[matches_probe], right[matches_probe]


def _find_run_ends(is_last: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run."""
    stops = np.flatnonzero(is_last) + 1
    return np.repeat(stops, np.diff(stops, prepend=0))
