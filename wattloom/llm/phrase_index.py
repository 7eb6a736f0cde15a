"""Build a positional inverted index of a corpus and search it for benchmark texts.

The index is partitioned by document. Each row is a *segment*: the sorted terms of a few megabytes
of whole documents, and each term's positions. This keeps posting lists short even for frequent terms,
avoids a shuffle at build time, and lets segments be searched independently. An index can be reused
for any number of benchmarks.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    changes,
    merge_spans,
    lengths_to_offsets,
    lengths_to_group_ids,
    slice_by_weight,
    concat_ranges,
    runs,
)
from wattloom.llm.corpus import checkpoint_to_scratch, total_text_bytes, select_texts
from wattloom.llm.records import Batches
from wattloom.llm.words import iter_chunks, split_words
from wattloom.sources.folders import create_scratch_folder

# Every non-alphanumeric ASCII character is a term separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SEGMENT_BYTES = 1 << 22
SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms binary, frequencies binary, positions binary"
# Rows are large, so Parquet must check the row group size after every row. Postings compress poorly.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# Benchmark texts are broadcast in blocks of about this size.
BLOCK_BYTES = 1 << 23
WINDOWS_AT_ONCE = 1 << 16
CANDIDATES_PER_BATCH = 1 << 19


class PositionalIndex:
    """A Parquet-backed index. Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index all documents and write to a new directory at ``path``, or to session scratch space by default."""
        path = (
            path
            or f"{create_scratch_folder(docs.sparkSession, 'phrase-index')}/segments"
        )
        select_texts(docs).mapInArrow(_build_segments, SEGMENT_SCHEMA).write.options(
            **PARQUET_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        return self.segments.select(
            F.inline(F.arrays_zip("doc_ids", "doc_words"))
        ).toDF("doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search the documents for every ``window``-word n-gram of ``items`` (``item_id``, ``text``).

        A shorter item forms a single window, and an item without words forms none. A window's words must
        appear in order, with at most ``slop`` intervening words. Returns ``doc_id``, ``item_id`` as a string,
        ``start`` and ``end`` (word offsets, end exclusive), and ``exact``, which flags matches without
        intervening words. Overlapping matches with the same item and ``exact`` value are merged.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "a window needs a word at least, and the slop can't be negative"
            )
        items = items.select(
            F.col("item_id").cast("string"), F.col("text").cast("string")
        ).dropna(subset="text")
        n_blocks = total_text_bytes(items) // block_bytes + 1
        block_id = F.pmod(
            F.xxhash64("item_id", F.when(F.isnull("item_id"), F.col("text"))),
            F.lit(n_blocks),
        )
        blocks = (
            items.filter(block_id == i).distinct().toArrow() for i in range(n_blocks)
        )
        return reduce(
            DataFrame.unionByName,
            (self._search_block(block, window, slop) for block in blocks),
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        words = split_words(
            items["text"].cast(pa.large_binary()).to_pylist(), True, SEPARATORS
        )
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        word_counts = words.counts()
        n_windows = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        item_indices = lengths_to_group_ids(n_windows)
        block = _PhraseBlock(
            *np.unique(words.hashes(), return_inverse=True),
            starts=concat_ranges(words.offsets[:-1], n_windows),
            widths=np.minimum(word_counts, window)[item_indices],
            items=encoded_ids.indices.to_numpy()[item_indices],
        )
        broadcast_block = self.segments.sparkSession.sparkContext.broadcast(
            (tuple(block), encoded_ids.dictionary)
        )

        def search_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
            phrases = _PhraseBlock(*broadcast_block.value[0])
            item_ids = broadcast_block.value[1]
            for batch in batches:
                for row_index in range(len(batch)):
                    yield _IndexSegment(batch, row_index).matches(
                        phrases, item_ids, slop
                    )

        schema = "doc_id long, item_id string, start long, end long, exact boolean"
        matches = checkpoint_to_scratch(
            self.segments.mapInArrow(search_segments, schema), "phrase-matches"
        )
        broadcast_block.destroy()
        return matches


def find_contamination(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report the benchmark items that overlap each indexed document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), those matches as ``spans``,
    their sorted ``item_ids``, ``contaminated``, and the ``near_item_ids`` that match only with up to
    ``slop`` intervening words. Null and empty texts have no words. An item with a null ID counts towards
    ``n_hit`` but is not listed, and duplicate items count once. See :mod:`wattloom.llm` for input edge cases.
    """
    is_exact = F.col("exact")
    doc_matches = index.search(items, window, slop).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("item_ids"),
        F.collect_set("item_id").alias("all_ids"),
    )
    sorted_arrays = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("spans", "item_ids", "all_ids")
    }
    n_hit_sql = """aggregate(
        spans,
        struct(0L AS total, 0L AS reach),
        (so_far, span) -> struct(
            so_far.total + greatest(span.end - greatest(span.start, so_far.reach), 0) AS total,
            greatest(span.end, so_far.reach) AS reach)
    ).total"""
    return (
        index.documents()
        .join(doc_matches, "doc_id", "left")
        .withColumns(sorted_arrays)
        .selectExpr(
            "doc_id",
            "n_words",
            f"{n_hit_sql} AS n_hit",
            "spans",
            "item_ids",
            "size(spans) > 0 AS contaminated",
            "array_except(all_ids, item_ids) AS near_item_ids",
        )
    )


def _build_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, SEGMENT_BYTES):
        words = split_words(chunk.texts, True, SEPARATORS)
        hashes = words.hashes()
        order = np.argsort(hashes)
        run_starts, frequencies = runs(changes(hashes[order]))
        positions = np.sort(lengths_to_group_ids(frequencies) << 32 | order).astype(
            np.uint32
        )
        postings = {
            "terms": hashes[order[run_starts]],
            "frequencies": frequencies.astype(np.uint32),
            "positions": positions,
        }
        documents = {"doc_ids": [chunk.doc_ids], "doc_words": [words.counts()]}
        yield pa.record_batch(
            documents | {name: [values.tobytes()] for name, values in postings.items()}
        )


class _PhraseBlock(NamedTuple):
    """The search windows of a block of items. Each is a range of ``words``, which index the distinct ``terms``."""

    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    items: np.ndarray


class _IndexSegment:
    """One row of the index. Postings are packed into a sorted array of ``term_id << 32 | position``."""

    def __init__(self, batch: pa.RecordBatch, row_index: int):
        self.doc_ids = batch["doc_ids"][row_index].values.to_numpy()
        self.doc_starts = lengths_to_offsets(
            batch["doc_words"][row_index].values.to_numpy()
        )
        self.terms = np.frombuffer(batch["terms"][row_index].as_py(), np.uint64)
        self.frequencies = np.frombuffer(
            batch["frequencies"][row_index].as_buffer(), np.uint32
        ).astype(np.int64)
        self.positions = np.frombuffer(
            batch["positions"][row_index].as_buffer(), np.uint32
        )
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.postings = np.append(
            lengths_to_group_ids(self.frequencies) << 32 | self.positions,
            len(self.terms) << 32,
        )

    def matches(
        self, phrases: _PhraseBlock, item_ids: pa.Array, slop: int
    ) -> pa.RecordBatch:
        key_shape = len(self.doc_ids), max(len(item_ids), 1), 2
        span_batches = [np.empty((3, 0), np.int64)]
        for item_indices, term_ids in self._possible(phrases):
            windows, starts, ends = self._occurrences(term_ids, slop)
            doc_indices = np.searchsorted(self.doc_starts, starts, "right") - 1
            group_keys = np.ravel_multi_index(
                (
                    doc_indices,
                    item_indices[windows],
                    ends - starts == term_ids.shape[1],
                ),
                key_shape,
            )
            within_doc = ends <= self.doc_starts[doc_indices + 1]
            span_batches.append(
                merge_spans(
                    group_keys[within_doc], starts[within_doc], ends[within_doc]
                )
            )
        group_keys, starts, ends = merge_spans(*np.concatenate(span_batches, axis=1))
        doc_indices, item_indices, is_exact = np.unravel_index(group_keys, key_shape)
        spans = {
            "start": starts - self.doc_starts[doc_indices],
            "end": ends - self.doc_starts[doc_indices],
            "exact": is_exact == 1,
        }
        return pa.record_batch(
            {
                "doc_id": self.doc_ids[doc_indices],
                "item_id": item_ids.take(item_indices),
            }
            | spans
        )

    def _possible(
        self, phrases: _PhraseBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of item indices and term IDs for windows whose terms all occur in this segment."""
        segment_term_ids = np.searchsorted(self.terms, phrases.terms)
        is_missing = (
            np.searchsorted(self.terms, phrases.terms, "right") == segment_term_ids
        )
        missing_cumsum = lengths_to_offsets(is_missing[phrases.words])
        candidates = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.widths]
            == missing_cumsum[phrases.starts]
        )
        for width in np.unique(phrases.widths[candidates]):
            same_width = candidates[phrases.widths[candidates] == width]
            for windows in np.array_split(
                same_width, len(same_width) // WINDOWS_AT_ONCE + 1
            ):
                term_ids = segment_term_ids[
                    phrases.words[phrases.starts[windows, None] + np.arange(width)]
                ]
                for batch_slice in slice_by_weight(
                    self.frequencies[term_ids].min(axis=1), CANDIDATES_PER_BATCH
                ):
                    yield phrases.items[windows[batch_slice]], term_ids[batch_slice]

    def _occurrences(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each window's posting lists, rarest term first, shifting each by its offset in the window."""
        frequency_order = np.argsort(self.frequencies[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
        windows = lengths_to_group_ids(self.frequencies[rarest_terms])
        starts = (
            self.positions[
                concat_ranges(
                    self.list_starts[rarest_terms], self.frequencies[rarest_terms]
                )
            ]
            - frequency_order[windows, 0]
        )
        for offsets in frequency_order.T[1:]:
            expected_positions = starts + offsets[windows]
            within_slop = (
                self._next(
                    term_ids[windows, offsets[windows]], expected_positions - slop
                )
                <= expected_positions + slop
            )
            windows = windows[within_slop]
            starts = starts[within_slop]

        # Intervening words can move a match's start earlier, so verify the term order from each candidate start.
        windows = np.repeat(windows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        ends = starts
        for offset, column in enumerate(term_ids.T):
            positions = self._next(column[windows], ends)
            is_match = positions <= starts + offset + (slop if offset else 0)
            windows = windows[is_match]
            starts = starts[is_match]
            ends = positions[is_match] + 1
        return windows, starts, ends

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a position past all documents if none."""
        return self.postings[
            np.searchsorted(
                self.postings, term_ids << 32 | np.maximum(min_positions, 0)
            )
        ] - (term_ids << 32)
