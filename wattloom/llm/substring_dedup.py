"""Deduplicate passages across documents using difference-cover sampling.

A difference cover modulo ``v`` is a set of residues such that any two positions can be shifted into
it by a common offset smaller than ``v`` (Burkhardt and Karkkainen, 2003). It is therefore enough to hash
short n-grams (*anchors*) at cover positions: two identical windows always share an anchor at the same
offset. Anchors found in multiple documents are extended to their enclosing windows, which are then
grouped by content. Documents are never compared pairwise, however many share a passage.
"""

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import from_lists, lengths_to_group_ids, concat_ranges
from wattloom.llm.corpus import (
    join_document_attributes,
    checkpoint_to_scratch,
    total_text_bytes,
    select_texts,
)
from wattloom.llm.records import (
    SPANS,
    Batches,
    RoutedRecords,
    build_records,
    find_duplicate_spans,
)
from wattloom.llm.words import (
    MIX_A,
    iter_chunks,
    concatenate,
    hash_windows,
    split_words,
)

# 32-bit keys are enough for anchors, since a hash collision only costs an unnecessary extension.
ANCHOR_DTYPE = np.dtype([("key", "u4"), ("doc_id", "i8"), ("place", "i4")])
WINDOW_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("place", "i4")])
BYTES_PER_WORD = 6
MAX_SEARCH_PERIOD = 21


def difference_cover(period: int) -> list[int]:
    """Return a difference cover modulo ``period``: minimal for short periods, else about 2 * sqrt(period) residues."""
    if period > MAX_SEARCH_PERIOD:
        step = isqrt(period - 1) + 1
        return sorted(
            {*range(step), *(step * multiple % period for multiple in range(step + 1))}
        )
    subsets = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        list(cover)
        for cover in subsets
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans``
    (zero-based word offsets, end exclusive). Each span is removed with its trailing whitespace; other
    whitespace is preserved. Windows are matched against the original input, without normalization,
    using two independent hashes. Repeats within a single document are kept, as are null and empty texts
    and those shorter than the window. Among identical texts, the one with the smallest id is kept.
    See :mod:`wattloom.llm` for input edge cases.

    A longer ``period`` produces fewer but shorter anchors, and so more false-positive candidates. It
    never affects the result, and defaults to half the window.
    """
    period = (window + 1) // 2 if period is None else period
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window's length")
    texts = select_texts(docs)
    candidates = checkpoint_to_scratch(
        _find_candidate_windows(texts, window, period), "anchored-windows"
    )
    duplicates = _find_duplicate_windows(texts, candidates, window)
    annotated = join_document_attributes(texts, duplicates).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS))
    )
    return annotated.mapInArrow(
        _remove_word_spans,
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS}",
    )


def _find_candidate_windows(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Find the start positions of windows that contain an anchor shared with another document."""
    cover = difference_cover(period)
    in_cover = np.isin(np.arange(period), cover)
    anchor_width = window - period + 1

    def emit_anchors(batches: Batches) -> Iterator[RoutedRecords]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk.texts)
            n_positions = np.where(
                words.counts() >= window, words.counts() - anchor_width + 1, 0
            )
            positions = concat_ranges(0, n_positions)
            sampled = np.flatnonzero(in_cover[positions % period])
            doc_indices = lengths_to_group_ids(n_positions)[sampled]
            positions = positions[sampled]
            hashes = hash_windows(
                words.hashes(), words.offsets[doc_indices] + positions, anchor_width
            )
            yield hashes, build_records(
                ANCHOR_DTYPE,
                key=hashes >> 32,
                doc_id=chunk.doc_ids[doc_indices],
                place=positions,
            )

    n_anchors = total_text_bytes(texts) / BYTES_PER_WORD * len(cover) / period
    return find_duplicate_spans(
        texts,
        emit_anchors,
        ANCHOR_DTYPE,
        n_anchors,
        reach=(1 - period, 1),
        spare_earliest=False,
    )


def _find_duplicate_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    def emit_windows(batches: Batches) -> Iterator[RoutedRecords]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk.texts)
            spans, n_spans = from_lists(chunk.rows["spans"])
            doc_indices = lengths_to_group_ids(n_spans)
            starts = spans.field("start").to_numpy()
            lengths = (
                np.minimum(
                    spans.field("end").to_numpy(),
                    words.counts()[doc_indices] - window + 1,
                )
                - starts
            )
            doc_indices = np.repeat(doc_indices, lengths)
            positions = concat_ranges(starts, lengths)
            hashes = words.hashes()
            offsets = words.offsets[doc_indices] + positions
            keys = hash_windows(hashes, offsets, window)
            partition_keys = hash_windows(hashes, offsets, window, MIX_A)
            yield partition_keys, build_records(
                WINDOW_DTYPE,
                key=keys,
                doc_id=chunk.doc_ids[doc_indices],
                place=positions,
            )

    n_windows = (
        candidates.select(F.inline("spans"))
        .agg(F.sum(F.col("end") - F.col("start")))
        .first()[0]
        or 0
    )
    candidate_texts = join_document_attributes(texts, candidates, "inner")
    return find_duplicate_spans(
        candidate_texts,
        emit_windows,
        WINDOW_DTYPE,
        n_windows,
        reach=(0, window),
        spare_earliest=True,
    )


def _remove_word_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk.texts)
        cleaned_texts = list(chunk.texts)
        n_removed = np.zeros(len(chunk.texts), np.int64)
        _, text_starts = concatenate(chunk.texts)
        for index, (text, spans) in enumerate(
            zip(chunk.texts, chunk.rows["spans"].to_pylist())
        ):
            if spans:
                doc_slice = slice(words.offsets[index], words.offsets[index + 1])
                word_starts = np.append(
                    words.starts[doc_slice] - text_starts[index], len(text)
                )
                bounds = [
                    0,
                    *(
                        word_starts[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    len(text),
                ]
                cleaned_texts[index] = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
                n_removed[index] = sum(span["end"] - span["start"] for span in spans)
        columns = {
            "doc_id": chunk.doc_ids,
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        }
        yield pa.record_batch(
            columns
            | {
                "n_words": words.counts(),
                "n_removed": n_removed,
                "spans": chunk.rows["spans"],
            }
        )
