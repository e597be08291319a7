"""Incremental term index updates that avoid re-reading unchanged documents.

Corpus statistics are aggregated across segments at search time, so segments are independent. New
documents go into new segments, and only segments with deletions are rewritten. Search scores are
identical to those from a full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, collect_list

from muster.llm import arrays
from muster.llm.search import (
    POSTINGS_SCHEMA,
    DOC_LIST_TERM,
    SEGMENT_BYTES,
    build_term_index,
    build_segment_rows,
)
from muster.llm.tasks import map_batches
from muster.storage.scratch import release_materialized, materialize


def upsert_documents(
    index: DataFrame, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the index with ``docs`` added, replacing any indexed documents with the same ids.

    As in ``build_term_index``, a document with null or empty text ends up with no indexed terms.
    """
    return remove_documents(index, docs).unionByName(
        build_term_index(docs, segment_bytes)
    )


def remove_documents(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a materialized index without the documents whose ``doc_id`` is in ``ids``.

    Null, duplicate and unknown ids are ignored, as are extra columns. Either input may be empty.
    """
    doc_lists = index.filter(col("term") == DOC_LIST_TERM).select("segment", "docs")
    doc_locations = map_batches(
        doc_lists, "segment long, doc_id long, number int", _locate_documents
    )
    docs_to_delete = doc_locations.join(
        ids.select(col("doc_id").cast("long")).distinct(), "doc_id"
    )
    deletions = materialize(
        docs_to_delete.groupBy("segment").agg(collect_list("number").alias("lost")),
        "segment-losses",
    )
    affected_segments = deletions.select("segment")
    # Each segment's deletions row has a null term, so it sorts before the document list row.
    affected_rows = (
        index.join(affected_segments, "segment", "left_semi")
        .unionByName(deletions, allowMissingColumns=True)
        .repartition("segment")
        .sortWithinPartitions("segment", asc_nulls_first("term"))
    )
    rewritten_rows = map_batches(affected_rows, POSTINGS_SCHEMA, _rewrite_segments)
    unchanged_rows = index.join(affected_segments, "segment", "left_anti")
    updated_index = materialize(rewritten_rows.unionByName(unchanged_rows), "postings")
    release_materialized(deletions)
    return updated_index


def _locate_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for doc_lists in batches:
        packed, offsets = arrays.flat_bytes(doc_lists["docs"])
        ids = packed.view(np.int64)
        id_offsets = offsets // 8
        row_idx = arrays.owners(id_offsets)
        yield [
            doc_lists["segment"].take(row_idx),
            ids,
            np.arange(len(ids)) - id_offsets[row_idx],
        ]


def _rewrite_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for rows in arrays.rebatch_by_key(batches, "segment"):
        for start, stop in pairwise(
            [*arrays.run_starts(rows["segment"].to_numpy()), len(rows)]
        ):
            doc_list = rows[start + 1 : start + 2]
            postings = rows[start + 2 : stop]
            yield from _remove_from_segment(
                rows["lost"][start].as_py(), doc_list, postings
            )


def _remove_from_segment(
    deleted_ordinals: list[int], doc_list: pa.Table, postings: pa.Table
) -> Iterator[list]:
    """Rebuild a segment without ``deleted_ordinals``, reassigning its id and document ordinals."""
    ids = arrays.flat_bytes(doc_list["docs"])[0].view(np.int64)
    keep_mask = np.ones(len(ids), bool)
    keep_mask[deleted_ordinals] = False
    if not keep_mask.any():
        return
    packed, offsets = arrays.flat_bytes(postings["docs"])
    ordinals = packed.view(np.uint16)
    counts = arrays.flat_bytes(postings["counts"])[0].view(np.uint32)[
        keep_mask[ordinals]
    ]
    term_rows, term_idx = np.unique(
        arrays.owners(offsets // 2)[keep_mask[ordinals]], return_inverse=True
    )
    new_ordinals = (np.cumsum(keep_mask) - 1)[ordinals[keep_mask[ordinals]]]
    yield from build_segment_rows(
        ids[keep_mask], postings["term"].take(term_rows), term_idx, new_ordinals, counts
    )
