"""Deduplicate byte substrings across documents using sharded suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so the corpus is sharded by content:

1. Every window of the minimum length selects an *anchor* within it, based only on its own bytes (the
   mod-minimizer of Groot Koerkamp and Pibiri, 2024). Consecutive windows with the same anchor form a
   *segment* (a ``PIECE`` record). Identical windows therefore fall in segments with identical anchors.
2. Segments are grouped by anchor. Identical segments are indexed only for the earliest document, since
   the later ones are exact duplicates. A segment with a unique anchor cannot match anything.
3. The remaining segments are sharded by anchor. Each shard builds a suffix array and a Burrows-Wheeler
   transform, then uses interval expansion to find suffixes with a common prefix of the minimum length.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    changes,
    from_lists,
    merge_spans,
    lengths_to_offsets,
    reduce_over_runs,
    lengths_to_group_ids,
    concat_ranges,
    runs,
    to_lists,
)
from wattloom.llm.burrows_wheeler import lcp_array, suffix_array, bytes_to_symbols
from wattloom.llm.corpus import (
    join_document_attributes,
    checkpoint_to_scratch,
    total_text_bytes,
    select_texts,
)
from wattloom.llm.records import (
    SPAN,
    SPANS,
    Batches,
    RoutedRecords,
    route_by_document,
    choose_partition_count,
    build_records,
    shuffle_records,
    group_spans_by_document,
    unpack_records,
)
from wattloom.llm.words import (
    GOLDEN,
    LOW_BYTE_MASKS,
    Chunk,
    iter_chunks,
    concatenate,
    uint64_view,
    hash_ranges,
)
from wattloom.session import get_shuffle_partitions

PIECE = np.dtype(
    [
        ("anchor", "u4"),
        ("digest", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
    ]
)
# A segment with its assigned shard, or WHOLE_COPY if it is an exact duplicate.
PLACED = np.dtype([*SPAN.descr, ("shard", "i8")])
WHOLE_COPY = -1
SHARD_BYTES = 1 << 17
SHARDS_PER_TASK = 64
WINDOWS_AT_ONCE = 1 << 15
# Sample one in this many documents to detect hot anchors. This only affects load balancing.
CROWD_SAMPLE = 64
CROWDED_PIECES = 16
MOST_CROWDED_ANCHORS = 1 << 20


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes, the removed ``spans`` (maximal runs, end
    exclusive), ``n_removed``, and ``text``: the kept bytes with U+FFFD replacing partially removed characters.
    Matches are computed on the original input and never cross document boundaries. Repeats within a single
    document are kept, as are null and empty texts and those shorter than ``min_length``. Among identical
    texts, the one with the smallest id is kept. See :mod:`wattloom.llm` for input edge cases.
    """
    if min_length < 1:
        raise ValueError("the minimum length must be positive")
    texts = select_texts(docs)
    segment_plan = checkpoint_to_scratch(
        _plan_segments(texts, min_length), "placed-pieces"
    )
    matches = _match_in_shards(
        texts,
        segment_plan.select("doc_id", "pieces").where(F.size("pieces") > 0),
        min_length,
    )
    exact_copies = segment_plan.select("doc_id", F.col("copies").alias("spans"))
    duplicates = (
        matches.unionByName(exact_copies)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    cleaned = join_document_attributes(texts, duplicates).mapInArrow(
        _remove_byte_spans, f"doc_id long, n_bytes long, kept binary, spans {SPANS}"
    )
    return cleaned.withColumns(
        {
            "n_removed": F.col("n_bytes") - F.length("kept"),
            "text": F.make_valid_utf8(F.col("kept").cast("string")),
        }
    )


def _anchor_params(window: int) -> tuple[int, int]:
    """Return the minimizer seed length and the number of possible anchor positions in a window."""
    seed_length = min(7, window)
    return seed_length, max((window - seed_length + 1) // 2, 1)


def _find_anchor_positions(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of windows sharing an anchor, and the offset of that anchor."""
    seed_length, n_positions = _anchor_params(window)
    n_seeds = window - seed_length + 1
    blocks = uint64_view(data)
    mod_offsets = np.arange(n_seeds) % n_positions
    run_starts = [np.empty(0, np.int64)]
    anchor_starts = [np.empty(0, np.int64)]
    for offset in range(0, len(blocks) - n_seeds + 1, WINDOWS_AT_ONCE):
        seed_hashes = (
            blocks[offset : offset + WINDOWS_AT_ONCE + n_seeds - 1]
            & LOW_BYTE_MASKS[seed_length]
        ) * GOLDEN
        positions = np.arange(len(seed_hashes))
        sliding_min = seed_hashes.view(np.int64) & -(1 << 32) | positions
        n_covered = 1
        while n_covered < n_seeds:
            step = min(n_covered, n_seeds - n_covered)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            n_covered = n_covered + step
        positions = positions[: len(sliding_min)]
        anchor_positions = positions + mod_offsets.take(
            (sliding_min & 0xFFFFFFFF) - positions
        )
        anchor_changes = np.flatnonzero(changes(anchor_positions))
        run_starts.append(offset + anchor_changes)
        anchor_starts.append(offset + anchor_positions[anchor_changes])
    run_starts = np.concatenate(run_starts)
    anchor_starts = np.concatenate(anchor_starts)
    anchor_changes = changes(anchor_starts)
    return run_starts[anchor_changes], anchor_starts[anchor_changes]


def _split_into_segments(
    chunk: Chunk, window: int, hot_anchors: pd.Index
) -> RoutedRecords:
    """Split texts into segments. Each window with a hot anchor becomes its own segment, keyed by its own hash."""
    data, text_starts = concatenate(chunk.texts)
    run_starts, anchor_starts = _find_anchor_positions(data, window)
    doc_starts = text_starts[:-1]
    doc_stops = text_starts[1:] - window
    first_run = np.searchsorted(run_starts, doc_starts, "right") - 1
    n_runs = np.where(
        doc_stops > doc_starts, np.searchsorted(run_starts, doc_stops) - first_run, 0
    )
    doc_indices = lengths_to_group_ids(n_runs)
    run_ids = concat_ranges(first_run, n_runs)
    starts = np.maximum(run_starts[run_ids], doc_starts[doc_indices])
    n_windows = (
        np.minimum(
            np.append(run_starts, len(data))[run_ids + 1], doc_stops[doc_indices]
        )
        - starts
    )
    anchors = hash_ranges(
        data,
        anchor_starts[run_ids],
        np.full(len(run_ids), window - _anchor_params(window)[1] + 1),
    )

    is_hot = hot_anchors.get_indexer(anchors) >= 0
    n_segments = np.where(is_hot, n_windows, 1)
    parent_indices = lengths_to_group_ids(n_segments)
    starts = concat_ranges(starts, n_segments)
    doc_indices = doc_indices[parent_indices]
    lengths = np.where(is_hot, 1, n_windows)[parent_indices] + window - 1
    digests = hash_ranges(data, starts, lengths)
    anchors = np.where(is_hot[parent_indices], digests, anchors[parent_indices])
    span_fields = {
        "doc_id": chunk.doc_ids[doc_indices],
        "start": starts - doc_starts[doc_indices],
        "length": lengths,
    }
    return anchors, build_records(
        PIECE, anchor=anchors >> 32, digest=digests, **span_fields
    )


def _find_hot_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Sample the corpus for skewed anchors with too many distinct segments to fit in one shard."""

    def emit_segment_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            anchors, segments = _split_into_segments(
                chunk, window, pd.Index([], dtype=np.uint64)
            )
            yield pa.record_batch(
                {
                    "anchor": anchors.astype(np.int64),
                    "digest": segments["digest"].astype(np.int64),
                }
            )

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(CROWD_SAMPLE)) == 0)
    counts = (
        sample.mapInArrow(emit_segment_hashes, "anchor long, digest long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_anchors = counts.where(F.col("count") >= CROWDED_PIECES).orderBy(
        F.desc("count"), "anchor"
    )
    return (
        hot_anchors.limit(MOST_CROWDED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .astype(np.uint64)
    )


def _plan_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's exact duplicates of earlier segments (``copies``) and segments to index (``pieces``)."""
    spark = texts.sparkSession
    hot_anchors_broadcast = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, window)
    )

    def emit_segments(batches: Batches) -> Iterator[RoutedRecords]:
        hot_anchors = pd.Index(hot_anchors_broadcast.value)
        return (
            _split_into_segments(chunk, window, hot_anchors)
            for chunk in iter_chunks(batches)
        )

    n_partitions = choose_partition_count(
        spark, 1.5 * total_text_bytes(texts) / _anchor_params(window)[1]
    )
    by_anchor = shuffle_records(
        texts,
        emit_segments,
        PIECE,
        n_partitions,
        likeness=lambda _, pieces: pieces["digest"],
    )
    schema = f"doc_id long, copies {SPANS}, pieces array<struct<start: int, end: int, shard: long>>"
    return shuffle_records(by_anchor, _assign_shards, PLACED, n_partitions).mapInArrow(
        _group_segments_by_document, schema
    )


def _assign_shards(batches: Batches) -> Iterator[RoutedRecords]:
    segments = unpack_records(batches, PIECE)
    segments = _filter_shared_anchors(segments.take(np.argsort(segments["anchor"])))
    segments = segments.take(np.lexsort((segments["digest"], segments["anchor"])))
    is_new_segment = changes(segments["anchor"]) | changes(segments["digest"])
    is_duplicate = segments["doc_id"] > reduce_over_runs(
        np.minimum, segments["doc_id"], is_new_segment
    )
    distinct = _filter_shared_anchors(segments[~is_duplicate])
    byte_offsets = reduce_over_runs(
        np.minimum,
        lengths_to_offsets(distinct["length"])[:-1],
        changes(distinct["anchor"]),
    )
    # Derive shard ids from content so that they don't collide across tasks.
    shards = (
        reduce_over_runs(
            np.add, distinct["digest"], changes(byte_offsets // SHARD_BYTES)
        )
        >> 1
    )
    for subset, shard in ((segments[is_duplicate], WHOLE_COPY), (distinct, shards)):
        ends = subset["start"] + subset["length"]
        yield route_by_document(
            build_records(
                PLACED,
                doc_id=subset["doc_id"],
                start=subset["start"],
                end=ends,
                shard=shard,
            )
        )


def _filter_shared_anchors(pieces: np.ndarray) -> np.ndarray:
    doc_ids = pieces["doc_id"]
    is_new_anchor = changes(pieces["anchor"])
    return pieces[
        reduce_over_runs(np.minimum, doc_ids, is_new_anchor)
        < reduce_over_runs(np.maximum, doc_ids, is_new_anchor)
    ]


def _group_segments_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group segments by document, merging those that overlap within a shard (as happens in periodic text)."""
    segments = unpack_records(batches, PLACED)
    segments = segments.take(np.lexsort((segments["shard"], segments["doc_id"])))
    is_new_group = changes(segments["doc_id"]) | changes(segments["shard"])
    group_ids, starts, ends = merge_spans(
        np.cumsum(is_new_group) - 1, segments["start"], segments["end"]
    )
    doc_ids = segments["doc_id"][is_new_group][group_ids]
    shards = segments["shard"][is_new_group][group_ids]
    doc_starts, _ = runs(changes(doc_ids))

    def build_list_array(mask: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [values[mask] for values in fields.values()], list(fields)
        )
        return to_lists(entries, np.add.reduceat(mask, doc_starts))

    exact_copies = build_list_array(shards == WHOLE_COPY, start=starts, end=ends)
    segments_to_index = build_list_array(
        shards != WHOLE_COPY, start=starts, end=ends, shard=shards
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[doc_starts],
            "copies": exact_copies,
            "pieces": segments_to_index,
        }
    )


def _match_in_shards(texts: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        contents = shard["content"].to_pylist()
        lengths = np.array([len(content) for content in contents])
        symbols = bytes_to_symbols(np.frombuffer(b"".join(contents), np.uint8))
        suffixes = suffix_array(symbols, window)
        group_ids = np.cumsum(lcp_array(symbols[suffixes - 1], window) < window)

        # Keep only suffixes whose first window lies within one segment; the end sentinel belongs to none.
        segment_indices = np.append(lengths_to_group_ids(lengths), 0)[suffixes]
        positions = suffixes - lengths_to_offsets(lengths)[segment_indices]
        valid = np.flatnonzero(positions + window <= lengths[segment_indices])
        doc_ids = shard["doc_id"].to_numpy()[segment_indices[valid]]
        is_duplicate = doc_ids > reduce_over_runs(
            np.minimum, doc_ids, changes(group_ids[valid])
        )
        starts = (
            shard["start"].to_numpy()[segment_indices[valid[is_duplicate]]]
            + positions[valid[is_duplicate]]
        )
        return pa.table(
            group_spans_by_document(
                build_records(
                    SPAN,
                    doc_id=doc_ids[is_duplicate],
                    start=starts,
                    end=starts + window,
                )
            )
        )

    n_bytes = (
        pieces.select(F.inline("pieces"))
        .agg(F.sum(F.col("end") - F.col("start")))
        .first()[0]
        or 0
    )
    n_tasks = max(
        get_shuffle_partitions(texts.sparkSession),
        n_bytes // (SHARD_BYTES * SHARDS_PER_TASK),
    )
    contents = join_document_attributes(texts, pieces, "inner").mapInArrow(
        _extract_segment_bytes, "shard long, doc_id long, start int, content binary"
    )
    return (
        contents.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, f"doc_id long, spans {SPANS}")
    )


def _extract_segment_bytes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        segments, n_segments = from_lists(chunk.rows["pieces"])
        doc_indices, (starts, ends, shards) = lengths_to_group_ids(n_segments), (
            field.to_numpy() for field in segments.flatten()
        )
        byte_ranges = zip(doc_indices.tolist(), starts.tolist(), ends.tolist())
        contents = pa.array(
            [
                chunk.texts[doc_index][start:end]
                for doc_index, start, end in byte_ranges
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "shard": shards,
                "doc_id": chunk.doc_ids[doc_indices],
                "start": starts,
                "content": contents,
            }
        )


def _remove_byte_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        spans, n_spans = from_lists(chunk.rows["spans"])
        doc_indices, starts, ends = merge_spans(
            lengths_to_group_ids(n_spans),
            *(field.to_numpy() for field in spans.flatten()),
        )
        n_spans = np.bincount(doc_indices, minlength=len(chunk.texts))
        cleaned_texts = list(chunk.texts)
        offsets = lengths_to_offsets(n_spans)
        for index in np.flatnonzero(n_spans):
            text, doc_slice = chunk.texts[index], slice(
                offsets[index], offsets[index + 1]
            )
            cleaned_texts[index] = b"".join(
                text[a:b]
                for a, b in zip([0, *ends[doc_slice]], [*starts[doc_slice], len(text)])
            )
        columns = {
            "doc_id": chunk.doc_ids,
            "n_bytes": [len(text) for text in chunk.texts],
        }
        merged_spans = to_lists(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), n_spans
        )
        yield pa.record_batch(
            columns
            | {"kept": pa.array(cleaned_texts, pa.binary()), "spans": merged_spans}
        )
