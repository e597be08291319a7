"""Find records that share a key in a large set of small records with mostly unique keys.

Word hashes and signatures outnumber documents a hundred to one, and the per-row overhead far
exceeds their size. Tasks therefore pack records into binary blocks by key range, Spark shuffles
the blocks, and only records with a shared key are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from muster.llm import arrays
from muster.llm.tasks import map_batches
from muster.operators.skew import get_shuffle_partitions
from muster.sources.schemas import to_ddl

_NUMPY_TYPES = {"long": "<i8", "int": "<i4"}
_IS_SHARED = "_is_shared"
_RECORD_BATCH_SIZE = 1 << 19
_MIN_RANGES = 1024


def find_records_with_shared_key(
    df: DataFrame, columns: Mapping[str, str], generate_records: Callable, *args
) -> DataFrame:
    """Return the records generated from ``df`` that share their key with a different record.

    ``generate_records`` follows the ``map_batches`` contract and yields the integer ``columns``,
    the first of which is the key. Identical records count as one, but the output may contain
    duplicates. To avoid skew, each block of about half a million records sends only one record per
    key to that key's reducer. The rest are already marked as shared and are spread across partitions.
    """
    fields = [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in columns.items()]
    record_dtype = np.dtype([*fields, (_IS_SHARED, bool)])
    key = next(iter(columns))
    num_ranges = max(_MIN_RANGES, 4 * get_shuffle_partitions(df.sparkSession))

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_record_blocks(
            generate_records(batches, *args), record_dtype
        ):
            records, key_starts = _deduplicate_and_mark_shared(block)
            range_ids = _compute_record_identities(records)
            range_ids[key_starts] = arrays.mix64(
                records[key][key_starts].view(np.uint64)
            )
            range_ids = (range_ids % num_ranges).astype(np.int32)
            order = np.argsort(range_ids)
            range_starts = arrays.run_starts(range_ids[order])
            byte_offsets = np.append(range_starts, len(order)) * record_dtype.itemsize
            yield [
                range_ids[order[range_starts]],
                arrays.to_binary_array(records.take(order).view("u1"), byte_offsets),
            ]

    def filter_shared_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for packed_batch in arrays.rebatch_by_key(
            arrays.iter_text_slices(batches, column="records"), "range"
        ):
            records, _ = _deduplicate_and_mark_shared(
                arrays.flat_bytes(packed_batch["records"])[0].view(record_dtype)
            )
            yield [records[name][records[_IS_SHARED]] for name in columns]

    packed_df = map_batches(df, "range int, records binary", pack_records)
    return map_batches(
        packed_df.repartition("range").sortWithinPartitions("range"),
        to_ddl(columns),
        filter_shared_records,
    )


def _iter_record_blocks(
    column_batches: Iterable[list], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Rebatch ``column_batches`` into fixed-size structured arrays with the shared flag unset."""
    block = np.zeros(_RECORD_BATCH_SIZE, record_dtype)
    num_filled = 0
    for columns in column_batches:
        columns = [np.asarray(column) for column in columns]
        while chunk_size := min(len(columns[0]), len(block) - num_filled):
            for name, column in zip(record_dtype.names, columns):
                block[name][num_filled : num_filled + chunk_size] = column[:chunk_size]
            columns, num_filled = [
                column[chunk_size:] for column in columns
            ], num_filled + chunk_size
            if num_filled == len(block):
                yield block
                num_filled = 0
    if num_filled:
        yield block[:num_filled]


def _deduplicate_and_mark_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct records sorted by key with shared keys flagged, and each key's start index."""
    key = records.dtype.names[0]
    record_hashes = _compute_record_identities(records)
    order = np.argsort(record_hashes)
    is_new = np.ones(len(order), bool)
    is_new[1:] = (np.diff(record_hashes[order]) != 0) | (
        np.diff(records[key][order]) != 0
    )
    distinct_idx = order[is_new]
    # OR the flags of duplicates, since only one task may have seen another record with their key.
    was_shared = np.logical_or.reduceat(
        records[_IS_SHARED][order], np.flatnonzero(is_new)
    )
    key_order = np.argsort(records[key][distinct_idx])
    records = records.take(distinct_idx[key_order])
    key_starts = arrays.run_starts(records[key])
    key_counts = np.diff(key_starts, append=len(records))
    records[_IS_SHARED] = was_shared[key_order] | np.repeat(key_counts > 1, key_counts)
    return records, key_starts


def _compute_record_identities(records: np.ndarray) -> np.ndarray:
    record_hashes = np.zeros(len(records), np.uint64)
    for name in records.dtype.names[:-1]:
        record_hashes = arrays.mix64(record_hashes + records[name].astype(np.uint64))
    return record_hashes
