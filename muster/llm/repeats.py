"""Substring deduplication on a compacted de Bruijn graph.

Every window of ``width`` words is an *edge* from the *node* of its first ``width - 1`` words to
that of its last, and every text is a walk through this graph. A node is a *junction* if not all
walks enter and leave it the same way. Between two junctions lies a nonbranching path, which each
walk traverses fully or not at all (Minkin, Pham and Medvedev, 2017). A window is therefore repeated
if and only if its path is traversed at least twice, and there are far fewer paths than windows.

1. Group consecutive edges into runs keyed by minimizer (Roberts et al., 2004). Equal edges have
   equal minimizers, so runs with a unique minimizer can be pruned.
2. Group the edges of the remaining passages by node to find the junctions.
3. Join the junctions to the runs, and the runs to the passages, to compact each passage into
   a few paths with their source positions.
4. Hash the words at those positions. A path is repeated only if the digests match.

A heavily skewed passage, such as one in a third of all documents, only goes through counts, which
are partially aggregated before each shuffle, and salted joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    size,
    sort_array,
    struct,
    zip_with,
)
from xxhash import xxh3_128_digest

from muster.llm import arrays
from muster.llm.corpus import (
    find_hot_keys,
    select_id_and_text,
    deduplicate_by_id,
    require,
    sanitize_text,
)
from muster.llm.sieve import find_records_with_shared_key
from muster.llm.tasks import map_batches, map_texts, short_lived_shuffles
from muster.operators.skew import salted_join
from muster.storage.scratch import release_materialized, materialize

# A run of edges in ``[start, stop)`` whose minimizer is the seed at word ``seed_at``.
_MINIMIZER_RUN_COLUMNS = {
    "minimizer": "long",
    "doc_id": "long",
    "start": "int",
    "stop": "int",
    "seed_at": "int",
}
# One visit to a node. The minimizer starts ``offset`` words into the outgoing edge.
_NODE_VISIT_COLUMNS = {
    "node": "long",
    "way": "long",
    "minimizer": "long",
    "offset": "int",
}
# A document's passages, one per line of ``text``, and the edge ranges they cover.
_PASSAGE_SCHEMA = "doc_id long, text string, starts array<int>, stops array<int>"
_WALK_SCHEMA = "digest_high long, digest_low long, doc_id long, start int, stop int"


def find_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Return the maximal word spans (``doc_id``, ``start``, ``stop``) whose windows all repeat.

    A window of ``width`` words repeats if it also occurs at another position in any document,
    including the same one. Spans may overlap. Words are split on ASCII whitespace and compared
    without normalisation. Null, empty and shorter texts have no windows. Documents are deduplicated
    by id (see the package docstring), so a duplicate row does not count as repeated text.
    """
    return _find_repeated_spans(
        select_id_and_text(deduplicate_by_id(docs)), width
    ).select("doc_id", inline("spans"))


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Return one row per document, with all spans from ``find_repeats`` removed from ``text``.

    Adds or overwrites ``n_words`` (the count before removal) and ``n_removed``. Words are removed
    with their trailing whitespace, and all other bytes are preserved. Texts without repeats,
    including nulls, are returned unchanged. Other columns are passed through.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.drop("n_words", "n_removed").select("doc_id", struct("*").alias("row"))
    # Never broadcast the spans: they grow with the corpus, and their file size understates their size.
    with_spans = rows.join(
        _find_repeated_spans(select_id_and_text(docs), width).hint("merge"),
        "doc_id",
        "left",
    )
    return_type = "struct<text: string, n_words: long, n_removed: long>"
    result_col = map_texts(
        _remove_spans, return_type, sanitize_text("row.text"), col("spans")
    )
    # The explode blocks predicate pushdown, which would rerun the UDF for a downstream filter.
    cleaned = with_spans.select("row", explode(array(result_col)).alias("cut"))
    updated_row = col("row").withField("text", coalesce("cut.text", "row.text"))
    return cleaned.withColumn("row", updated_row).select(
        "row.*", "cut.n_words", "cut.n_removed"
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains repeats."""
    require(width > 0, "width must be positive")
    with short_lived_shuffles(texts.sparkSession):
        minimizer_runs = materialize(
            find_records_with_shared_key(
                texts, _MINIMIZER_RUN_COLUMNS, _emit_minimizer_runs, width
            ),
            "stretches",
        )
        spans_agg = collect_list(struct("start", "stop")).alias("spans")
        candidates = texts.join(
            minimizer_runs.groupBy("doc_id").agg(spans_agg), "doc_id"
        )
        passages = materialize(
            map_batches(candidates, _PASSAGE_SCHEMA, _extract_passages, width),
            "passages",
        )
        out_edges = materialize(_find_junction_out_edges(passages, width), "junctions")
        walks = _compact_paths(passages, minimizer_runs, out_edges, width)
        spans = materialize(_find_repeated_parts(passages, walks, width), "repeats")
    release_materialized(minimizer_runs, passages, out_edges)
    return spans


def _find_junction_out_edges(passages: DataFrame, width: int) -> DataFrame:
    """Return the outgoing edges of junctions, as each ``minimizer`` and its ``offsets`` in them.

    Other edges with the same minimizer and offset also cause a split. This is harmless because
    all their occurrences are split the same way.
    """
    junctions = find_records_with_shared_key(
        passages.select("text"), _NODE_VISIT_COLUMNS, _emit_node_visits, width
    )
    offsets = collect_set("offset").alias("offsets")
    return junctions.filter("offset >= 0").groupBy("minimizer").agg(offsets)


def _compact_paths(
    passages: DataFrame, minimizer_runs: DataFrame, out_edges: DataFrame, width: int
) -> DataFrame:
    """Return one row per walk over a nonbranching path, with a digest of its source words."""
    run_split_points = expr(
        "filter(transform(offsets, o -> seed_at - o), at -> at >= start AND at < stop)"
    )
    branching_runs = salted_join(
        minimizer_runs,
        out_edges,
        ["minimizer"],
        hot=find_hot_keys(minimizer_runs, "minimizer"),
    )
    split_points = branching_runs.groupBy("doc_id").agg(
        flatten(collect_list(run_split_points)).alias("cuts")
    )
    return map_batches(
        passages.join(split_points, "doc_id", "left"), _WALK_SCHEMA, _emit_walks, width
    )


def _find_repeated_parts(
    passages: DataFrame, walks: DataFrame, width: int
) -> DataFrame:
    """Return the passage spans that remain after excluding paths traversed only once."""
    position_aggs = (F.min(name).alias(name) for name in ("doc_id", "start", "stop"))
    paths = walks.groupBy("digest_high", "digest_low").agg(
        count("*").alias("walks"), *position_aggs
    )
    gaps = paths.filter("walks = 1").selectExpr(
        "doc_id", "array(stop) starts", "array(start) stops"
    )
    starts, stops = (
        sort_array(flatten(collect_list(name))) for name in ("starts", "stops")
    )
    candidate_spans = zip_with(
        starts,
        stops,
        lambda start, stop: struct(
            start.alias("start"), (stop + width - 1).alias("stop")
        ),
    )
    spans = F.filter(
        candidate_spans, lambda span: span.stop - span.start >= width
    ).alias("spans")
    bounds = passages.drop("text").unionByName(gaps)
    return bounds.groupBy("doc_id").agg(spans).filter(size("spans") > 0)


def _compute_minimizers(
    words: arrays.WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's lowest seed hash, that seed's offset in the edge, and edge offsets by text."""
    seed_width = (width + 2) // 3
    seeds, seed_offsets = words.windows(seed_width)
    edge_counts = np.maximum(words.counts - width + 1, 0)
    first_seeds = arrays.concat_ranges(seed_offsets[:-1], edge_counts)
    packed_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    minimizer_idx = arrays.sliding_minimum(packed_keys, width - seed_width + 1)[
        first_seeds
    ].astype(np.uint32)
    return (
        seeds[minimizer_idx].view(np.int64),
        minimizer_idx - first_seeds,
        arrays.sizes_to_offsets(edge_counts),
    )


def _emit_minimizer_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list]:
    for docs in arrays.iter_text_slices(batches):
        minimizers, offsets, first_edges = _compute_minimizers(
            arrays.WordSpans.of(docs["text"]), width
        )
        is_run_start = np.ones(len(offsets) + 1, bool)
        is_run_start[1:-1] = offsets[1:] != offsets[:-1] - 1
        is_run_start[first_edges] = True
        bounds = np.flatnonzero(is_run_start)
        run_starts = bounds[:-1]
        doc_idx = np.searchsorted(first_edges, run_starts, "right") - 1
        start = run_starts - first_edges[doc_idx]
        stop = bounds[1:] - first_edges[doc_idx]
        yield [
            minimizers[run_starts],
            docs["doc_id"].take(doc_idx),
            start,
            stop,
            start + offsets[run_starts],
        ]


def _extract_passages(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    for docs in arrays.iter_text_slices(batches):
        words = arrays.WordSpans.of(docs["text"])
        doc_idx, starts, stops = _merge_spans(docs["spans"], words)
        lines = [
            b" ".join(words.spelled(start, stop + width - 1).split())
            for start, stop in zip(starts, stops)
        ]
        line_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
        texts = [
            b"\n".join(lines[start:stop]) for start, stop in pairwise(line_offsets)
        ]
        positions = starts - words.offsets[doc_idx], stops - words.offsets[doc_idx]
        yield [
            docs["doc_id"],
            texts,
            *(pa.ListArray.from_arrays(line_offsets, pos) for pos in positions),
        ]


def _split_passage_words(passages: pa.RecordBatch) -> arrays.WordSpans:
    return arrays.WordSpans.of(pc.split_pattern(passages["text"], "\n").flatten())


def _emit_node_visits(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    """Yield every node visit. ``way`` hashes the previous and next words, using 0 at passage ends."""
    for passages in arrays.iter_text_slices(batches):
        words = _split_passage_words(passages)
        nodes, first_nodes = words.windows(width - 1)
        first_words = arrays.concat_ranges(words.offsets[:-1], np.diff(first_nodes))
        prev_hashes = words.hashes[first_words - 1]
        next_hashes = words.hashes.take(first_words + width - 1, mode="clip")
        prev_hashes[first_nodes[:-1]] = next_hashes[first_nodes[1:] - 1] = 0
        minimizers, offsets, first_edges = _compute_minimizers(words, width)
        yield [
            nodes.view(np.int64),
            (arrays.mix64(prev_hashes) + next_hashes).view(np.int64),
            np.insert(minimizers, first_edges[1:], 0),
            np.insert(offsets, first_edges[1:], -1),
        ]


def _emit_walks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list]:
    for passages in arrays.iter_text_slices(batches):
        words = _split_passage_words(passages)
        passage_starts, passage_stops, split_points = (
            _get_parent_indices(passages[name]) << 32
            | passages[name].flatten().to_numpy()
            for name in ("starts", "stops", "cuts")
        )
        starts = np.sort(np.concatenate((passage_starts, split_points)))
        starts = starts[arrays.run_starts(starts)]
        passage_idx = np.searchsorted(passage_starts, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], passage_stops[-1]), passage_stops[passage_idx]
        )

        shift = (words.offsets[:-1] - passage_starts)[passage_idx]
        byte_starts, byte_ends = (
            words.starts[starts + shift],
            words.ends[stops + shift + width - 2],
        )
        text_bytes = words.data.tobytes()
        digests = [
            xxh3_128_digest(text_bytes[start:end])
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        positions = starts.astype(np.int32), stops.astype(np.int32)
        yield [*digest_halves, passages["doc_id"].take(starts >> 32), *positions]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus its word counts."""
    words = arrays.WordSpans.of(texts)
    doc_idx, starts, stops = _merge_spans(spans, words)
    n_removed = np.bincount(doc_idx, stops - starts, len(texts)).astype(np.int64)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.text_offsets[doc_idx + 1]
    )
    removed_byte_offsets = arrays.sizes_to_offsets(
        np.bincount(doc_idx, byte_ends - byte_starts, len(texts)).astype(np.int64)
    )
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    changed_idx = pa.array(np.arange(len(texts)), mask=n_removed == 0)
    cleaned_texts = (
        arrays.to_binary_array(
            remaining_bytes, words.text_offsets - removed_byte_offsets
        )
        .take(changed_idx)
        .cast(pa.string())
    )
    field_names = ["text", "n_words", "n_removed"]
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, n_removed], field_names
    )


def _merge_spans(
    spans: pa.Array, words: arrays.WordSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans, returning text indices and start and stop offsets into ``words``."""
    doc_idx = _get_parent_indices(spans)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    starts, stops = (
        words.offsets[doc_idx] + doc_idx + pos.to_numpy()
        for pos in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    doc_idx, starts, stops = (
        doc_idx[order],
        starts[order],
        np.maximum.accumulate(stops[order]),
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return (
        doc_idx[is_new_span],
        starts[is_new_span] - doc_idx[is_new_span],
        stops[np.roll(is_new_span, -1)] - doc_idx[is_new_span],
    )


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0)
    )
