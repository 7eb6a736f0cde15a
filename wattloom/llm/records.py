"""Shuffle large numbers of small records, such as one hash per word of a corpus.

Spark's per-row overhead is several times the size of such a record, so each task packs the records
for a target partition into one binary payload, and Spark shuffles the payloads. The partition count
scales with the record count, which bounds the memory of the tasks that unpack them. At very high
partition counts the payloads would be nearly empty, so records are shuffled as ordinary rows instead.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.arrays import (
    changes,
    merge_spans,
    lengths_to_offsets,
    reduce_over_runs,
    runs,
    to_lists,
)
from wattloom.llm.words import mix64
from wattloom.session import get_shuffle_partitions

RECORDS_PER_TASK = 1 << 20
# Use the packed shuffle up to this many partitions, where a full buffer has over 100 records per partition.
MOST_DIRECT_PARTITIONS = 1 << 13
# A key is hot if more than this many records in one task's buffer share it.
HOT_GROUP = 4
SPAN = np.dtype([("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
SPANS = "array<struct<start: int, end: int>>"

Batches = Iterable[pa.RecordBatch]
# (shuffle keys, records). A shuffle key is an unsigned hash that determines the target partition.
RoutedRecords = tuple[np.ndarray, np.ndarray]
# (records, indices of the records to send, target partition ID for each index).
AddressedRecords = tuple[np.ndarray, np.ndarray, np.ndarray]


def choose_partition_count(spark: SparkSession, n_records: float) -> int:
    return max(get_shuffle_partitions(spark), int(n_records // RECORDS_PER_TASK) + 1)


def build_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(next(iter(fields.values()))), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def shuffle_records(
    df: DataFrame,
    emit: Callable[[Batches], Iterable[RoutedRecords]],
    record_dtype: np.dtype,
    n_partitions: int,
    likeness: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Apply ``emit`` to each partition of ``df`` and repartition the emitted records by shuffle key.

    ``likeness`` hashes shuffle keys and records so that duplicate records get the same value.
    If given, hot keys are salted as described in :func:`_salt_hot_keys`, and rows must have a ``doc_id``.
    """

    def assign_partitions(
        shuffle_keys: np.ndarray, records: np.ndarray
    ) -> AddressedRecords:
        record_indices = np.arange(len(records))
        if likeness:
            shuffle_keys, record_indices = _salt_hot_keys(
                shuffle_keys, records["doc_id"], likeness(shuffle_keys, records)
            )
        return records, record_indices, shuffle_keys % np.uint64(n_partitions)

    def map_partition(batches: Batches) -> Iterator[AddressedRecords]:
        return starmap(assign_partitions, _buffer_records(emit(batches)))

    if likeness:
        # Salts depend on which rows share a buffer, so a retried task must see its rows in the same order.
        df = df.sortWithinPartitions(
            *[name for name, dtype in df.dtypes if dtype in ("bigint", "int")]
        )
    if n_partitions > MOST_DIRECT_PARTITIONS:
        return _shuffle_as_rows(df, map_partition, record_dtype, n_partitions)
    return _shuffle_packed(df, map_partition, n_partitions)


def unpack_records(batches: Batches, record_dtype: np.dtype) -> np.ndarray:
    """Deserialise batches of :func:`shuffle_records` output into a structured array."""
    payloads = (
        np.frombuffer(payload.as_buffer(), np.uint8)
        for batch in batches
        for payload in batch["payload"]
    )
    matrices = [payload.reshape(record_dtype.itemsize, -1).T for payload in payloads]
    records = np.empty(sum(map(len, matrices)), record_dtype)
    if matrices:
        np.concatenate(matrices, out=_as_byte_matrix(records))
    return records


def route_by_document(records: np.ndarray) -> RoutedRecords:
    return mix64(records["doc_id"].astype(np.uint64)), records


def find_duplicate_spans(
    df: DataFrame,
    emit: Callable[[Batches], Iterable[RoutedRecords]],
    record_dtype: np.dtype,
    n_records: float,
    reach: tuple[int, int],
    spare_earliest: bool,
) -> DataFrame:
    """Find positions whose key also occurs in another document, or in an earlier one if ``spare_earliest`` is set.

    ``emit`` yields records with ``key``, ``doc_id`` and ``place`` fields. Each duplicate position expands to
    the span ``place + reach``. Returns the merged ``spans`` of each document that has duplicates.
    """

    def emit_duplicate_spans(batches: Batches) -> Iterator[RoutedRecords]:
        records = unpack_records(batches, record_dtype)
        records = records.take(np.argsort(records["key"]))
        doc_ids = records["doc_id"]
        is_new_key = changes(records["key"])
        comparison_ids = (
            doc_ids
            if spare_earliest
            else reduce_over_runs(np.maximum, doc_ids, is_new_key)
        )
        duplicates = records[
            comparison_ids > reduce_over_runs(np.minimum, doc_ids, is_new_key)
        ]
        starts = np.maximum(duplicates["place"] + reach[0], 0)
        ends = duplicates["place"] + reach[1]
        yield route_by_document(
            build_records(SPAN, doc_id=duplicates["doc_id"], start=starts, end=ends)
        )

    n_partitions = choose_partition_count(df.sparkSession, n_records)
    records_by_key = shuffle_records(
        df,
        emit,
        record_dtype,
        n_partitions,
        likeness=lambda shuffle_keys, _: shuffle_keys,
    )
    spans_by_doc = shuffle_records(
        records_by_key, emit_duplicate_spans, SPAN, n_partitions
    )
    return spans_by_doc.mapInArrow(
        lambda batches: [group_spans_by_document(unpack_records(batches, SPAN))],
        f"doc_id long, spans {SPANS}",
    )


def group_spans_by_document(spans: np.ndarray) -> pa.RecordBatch:
    """Return one row per document, with its spans merged and sorted."""
    doc_ids, starts, ends = merge_spans(spans["doc_id"], spans["start"], spans["end"])
    run_starts, counts = runs(changes(doc_ids))
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {"doc_id": doc_ids[run_starts], "spans": to_lists(merged, counts)}
    )


def _shuffle_packed(
    df: DataFrame,
    map_partition: Callable[[Batches], Iterable[AddressedRecords]],
    n_partitions: int,
) -> DataFrame:
    packed = df.mapInArrow(
        lambda batches: starmap(_pack_records, map_partition(batches)),
        "part int, payload binary",
    )
    return packed.repartitionById(n_partitions, "part")


def _shuffle_as_rows(
    df: DataFrame,
    map_partition: Callable[[Batches], Iterable[AddressedRecords]],
    record_dtype: np.dtype,
    n_partitions: int,
) -> DataFrame:
    """Shuffle one row per record, then pack the records into the same format as :func:`_shuffle_packed`."""
    # Spark has no unsigned integers, so reinterpret each field as a signed integer of the same width.
    signed_dtypes = {
        name: np.dtype(f"i{record_dtype[name].itemsize}") for name in record_dtype.names
    }
    schema = pa.schema(
        {"part": pa.int32()}
        | {name: pa.from_numpy_dtype(dtype) for name, dtype in signed_dtypes.items()}
    )

    def to_record_batch(
        records: np.ndarray, picks: np.ndarray, parts: np.ndarray
    ) -> pa.RecordBatch:
        fields = [
            records[name][picks].view(dtype) for name, dtype in signed_dtypes.items()
        ]
        return pa.record_batch([parts.astype(np.int32), *fields], schema=schema)

    def pack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = build_records(
                record_dtype,
                **{
                    name: batch[name].to_numpy().view(record_dtype[name])
                    for name in signed_dtypes
                },
            )
            yield _pack_records(
                records, np.arange(len(records)), batch["part"].to_numpy()
            )

    record_rows = df.mapInArrow(
        lambda batches: starmap(to_record_batch, map_partition(batches)),
        from_arrow_schema(schema),
    )
    return record_rows.repartitionById(n_partitions, "part").mapInArrow(
        pack_batches, "part int, payload binary"
    )


def _buffer_records(parts: Iterable[RoutedRecords]) -> Iterator[RoutedRecords]:
    buffer, n_buffered = [], 0

    def flush() -> RoutedRecords:
        combined = tuple(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return combined

    for chunk in parts:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= RECORDS_PER_TASK:
            yield flush()
            n_buffered = 0
    if n_buffered:
        yield flush()


def _salt_hot_keys(
    shuffle_keys: np.ndarray, doc_ids: np.ndarray, likeness: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt a buffer's hot keys to reduce skew. Each key's earliest document is also sent with the unsalted key.

    Every record is still co-located with an earlier duplicate if one exists, while a key that occurs throughout
    the corpus sends only one document per buffer to its unsalted partition. Returns the shuffle keys
    and the record index for each.
    """
    sorted_hashes = np.sort(likeness)
    hot_keys = pd.Index(
        sorted_hashes[HOT_GROUP:][
            sorted_hashes[HOT_GROUP:] == sorted_hashes[:-HOT_GROUP]
        ]
    ).unique()
    group_ids = hot_keys.get_indexer(likeness)
    hot_indices = np.flatnonzero(group_ids >= 0)
    group_ids = group_ids[hot_indices]
    doc_ids = doc_ids[hot_indices]
    min_doc_ids = np.full(len(hot_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    representative_indices = hot_indices[doc_ids == min_doc_ids[group_ids]]
    shuffle_keys = np.concatenate([shuffle_keys, shuffle_keys[representative_indices]])
    shuffle_keys[hot_indices] = mix64(
        hot_keys.to_numpy() + min_doc_ids.astype(np.uint64)
    )[group_ids]
    return shuffle_keys, np.concatenate(
        [np.arange(len(likeness)), representative_indices]
    )


def _pack_records(
    records: np.ndarray, picks: np.ndarray, parts: np.ndarray
) -> pa.RecordBatch:
    """Pack the selected records into one row per partition, transposing their bytes for better compression.

    Records are written directly into the batch's buffer, so a task holds only two copies of them in memory.
    """
    parts = parts.astype(np.min_scalar_type(parts.max()))
    order = np.argsort(parts, kind="stable")
    parts, picks = parts[order], picks[order]
    starts, lengths = runs(changes(parts))
    boundaries = lengths_to_offsets(lengths)
    buffer = np.empty((len(picks), records.itemsize), np.uint8)
    for start, end in pairwise(boundaries.tolist()):
        buffer[start:end].reshape(records.itemsize, -1)[:] = _as_byte_matrix(
            records.take(picks[start:end])
        ).T
    offsets = pa.array(boundaries * records.itemsize, pa.int32()).buffers()[1]
    payloads = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(buffer)]
    )
    return pa.record_batch(
        {"part": parts[starts].astype(np.int32), "payload": payloads}
    )


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    """Return a view with one row of bytes per record."""
    return records.view(np.uint8).reshape(-1, records.itemsize)
