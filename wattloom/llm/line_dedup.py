"""Deduplicate lines within one word edit of an earlier line, using a deletion-neighbourhood join.

Two lines are one edit apart if deleting a word from one gives the other, or deleting the word at
the same position from both gives the same result (Bocek, Hunt and Stiller, 2007). Each line emits a
hash of itself and of every such deletion *variant*, and these hashes are the join keys. For each key, a
line is paired only with the earliest compatible line, and the pair is then verified word by word.

Two steps limit the number of variants. Exact duplicates emit them only once. And since one edit leaves
the first or last half of a line intact, lines that share neither half with another line are skipped.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    changes,
    reduce_over_runs,
    lengths_to_group_ids,
    concat_ranges,
)
from wattloom.llm.corpus import (
    join_document_attributes,
    checkpoint_to_scratch,
    total_text_bytes,
    select_texts,
)
from wattloom.llm.records import (
    Batches,
    RoutedRecords,
    choose_partition_count,
    build_records,
    shuffle_records,
    unpack_records,
)
from wattloom.llm.words import GOLDEN, iter_chunks, mix64, split_words

# A line keyed by the hash of one of its halves; ``digest`` and ``check`` are two hashes of all its words.
HALF_LINE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("digest", "u8"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("line_no", "i4"),
    ]
)
# A line keyed by the hash of its words, excluding the word at position ``gap``.
VARIANT_DTYPE = np.dtype(
    [("key", "u8"), ("gap", "i4"), ("doc_id", "i8"), ("line_no", "i4")]
)
NO_GAP = -1
MIN_WORDS_TO_EDIT = 6
BYTES_PER_HALF_LINE = 16
BYTES_PER_WORD = 6


def remove_repeated_lines(
    docs: DataFrame, min_words_to_edit: int = MIN_WORDS_TO_EDIT
) -> DataFrame:
    """Drop each line whose words match an earlier line exactly or within one edit.

    An edit inserts, deletes or replaces a word, and is only allowed between lines of at least
    ``min_words_to_edit`` words; shorter lines must match exactly. Lines are split on line feeds and ordered
    by ``doc_id`` and line number, so duplicates within a document count too. Matching uses the original
    input, so only the first line in a chain of edits is kept. Lines without words are always kept.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines``
    (zero-based line numbers). A null or empty text counts as one empty line.
    See :mod:`wattloom.llm` for the handling of irregular rows.
    """
    removed = F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
        "removed_lines"
    )
    joined = join_document_attributes(
        select_texts(docs), find_repeated_lines(docs, min_words_to_edit)
    )
    return joined.select(
        "doc_id", F.split("text", "\n").alias("lines"), removed
    ).select(
        "doc_id",
        join_lines_excluding("lines", "removed_lines").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def find_repeated_lines(
    docs: DataFrame, min_words_to_edit: int = MIN_WORDS_TO_EDIT
) -> DataFrame:
    """Return ``removed_lines``, as in :func:`remove_repeated_lines`, for documents with duplicate lines."""
    if min_words_to_edit < 2:
        raise ValueError(
            "any two single words are one edit apart: allow edits from two words on"
        )
    texts = select_texts(docs)
    prefiltered = checkpoint_to_scratch(
        _prefilter_lines(texts, min_words_to_edit), "screened-lines"
    )
    candidates = checkpoint_to_scratch(
        _select_candidate_lines(texts, prefiltered), "suspect-lines"
    )
    near_duplicates = _verify_candidate_pairs(
        _find_candidate_pairs(candidates), candidates
    )
    removed = F.sort_array(F.concat("copies", F.coalesce("edited", F.array()))).alias(
        "removed_lines"
    )
    duplicates = prefiltered.join(near_duplicates, "doc_id", "left").select(
        "doc_id", removed
    )
    return checkpoint_to_scratch(
        duplicates.where(F.size("removed_lines") > 0), "repeated-lines"
    )


def join_lines_excluding(lines_col: str, excluded_col: str) -> Column:
    """Concatenate an array of lines into text, omitting the line numbers in ``excluded_col``."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), excluded_col
    )
    return F.array_join(
        F.transform(retained_indices, lambda index: F.get(lines_col, index)), "\n"
    )


def within_one_edit(first: list, second: list) -> bool:
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(longer, shorter)) if a != b), len(shorter)
    )
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(longer) == len(shorter)) :]
    )


def _prefilter_lines(texts: DataFrame, min_words_to_edit: int) -> DataFrame:
    """Return each document's exact duplicate lines (``copies``) and near-duplicate candidates (``suspects``).

    Candidates are the remaining lines that share a half with a different line.
    """

    def get_blocking_keys(words: list[bytes], digest: int) -> list[int]:
        if len(words) < min_words_to_edit:
            return [digest]
        # The half length is based on the shorter line of a pair, which may be the other line.
        sizes = {len(words) // 2, (len(words) - 1) // 2}
        halves = (
            half
            for size in sizes
            for half in (words[:size], words[len(words) - size :])
        )
        return [xxhash.xxh3_64_intdigest(b" ".join(half), seed=1) for half in halves]

    def hash_halves(batches: Batches) -> Iterator[RoutedRecords]:
        for chunk in iter_chunks(batches):
            rows = []
            for doc_id, text in zip(chunk.doc_ids.tolist(), chunk.texts):
                for line_no, line in enumerate(text.split(b"\n")):
                    if words := line.split():
                        check, digest = divmod(
                            xxhash.xxh3_128_intdigest(b" ".join(words)) >> 32, 1 << 64
                        )
                        rows += [
                            (key, digest, check, doc_id, line_no)
                            for key in get_blocking_keys(words, digest)
                        ]
            records = np.array(rows, HALF_LINE_DTYPE)
            yield records["key"], records

    def filter_shared_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        lines = unpack_records(batches, HALF_LINE_DTYPE)
        lines = lines.take(np.argsort(lines["key"]))
        is_new_key = changes(lines["key"])
        digests_differ = reduce_over_runs(
            np.minimum, lines["digest"], is_new_key
        ) < reduce_over_runs(np.maximum, lines["digest"], is_new_key)
        is_shared = ~(is_new_key & np.roll(is_new_key, -1))
        columns = {
            name: lines[name][is_shared].astype(np.int64)
            for name in ("digest", "check", "doc_id")
        }
        yield pa.record_batch(
            columns
            | {
                "line_no": lines["line_no"][is_shared],
                "varied": digests_differ[is_shared],
            }
        )

    n_partitions = choose_partition_count(
        texts.sparkSession, total_text_bytes(texts) / BYTES_PER_HALF_LINE
    )
    by_half = shuffle_records(
        texts, hash_halves, HALF_LINE_DTYPE, n_partitions, likeness=lambda keys, _: keys
    )
    schema = "digest long, check long, doc_id long, line_no int, varied boolean"
    shared_lines = checkpoint_to_scratch(
        by_half.mapInArrow(filter_shared_keys, schema), "shared-lines"
    )
    position = F.struct("doc_id", "line_no")
    first_occurrences = checkpoint_to_scratch(
        shared_lines.groupBy("digest", "check").agg(F.min(position).alias("first")),
        "first-lines",
    )
    return (
        shared_lines.join(first_occurrences.hint("shuffle_hash"), ["digest", "check"])
        .where(F.col("varied") | (position > F.col("first")))
        .select("doc_id", "line_no", (position > F.col("first")).alias("is_copy"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("is_copy"), F.col("line_no"))).alias("copies"),
            F.collect_set(F.when(~F.col("is_copy"), F.col("line_no"))).alias(
                "suspects"
            ),
        )
    )


def _select_candidate_lines(texts: DataFrame, prefiltered: DataFrame) -> DataFrame:
    candidate_docs = join_document_attributes(
        texts,
        prefiltered.where(F.size("suspects") > 0).select("doc_id", "suspects"),
        "inner",
    )
    lines = candidate_docs.select(
        "doc_id", "suspects", F.split("text", "\n").alias("lines")
    )
    exploded = lines.select("doc_id", "lines", F.explode("suspects").alias("line_no"))
    return exploded.select(
        "doc_id", "line_no", F.get("lines", F.col("line_no")).alias("text")
    )


def _hash_line_variants(batches: Batches) -> Iterator[RoutedRecords]:
    """Hash each line as a sum of (word, position) terms, so prefix sums give every deletion variant's hash."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk.texts)
        line_indices = lengths_to_group_ids(words.counts())
        positions = concat_ranges(0, words.counts())
        terms = words.hashes() + positions.astype(np.uint64) * GOLDEN
        prefix_sums, shifted_sums = (
            np.insert(np.cumsum(mix64(term)), 0, 0) for term in (terms, terms - GOLDEN)
        )
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        variant_hashes = (
            prefix_sums[:-1]
            - prefix_sums[starts][line_indices]
            + shifted_sums[ends][line_indices]
            - shifted_sums[1:]
        )
        line_nos = chunk.rows["line_no"].to_numpy()
        for keys, gaps, lines in (
            (variant_hashes, positions, line_indices),
            (prefix_sums[ends] - prefix_sums[starts], NO_GAP, ...),
        ):
            yield keys, build_records(
                VARIANT_DTYPE,
                key=keys,
                gap=gaps,
                doc_id=chunk.doc_ids[lines],
                line_no=line_nos[lines],
            )


def _pair_with_earliest(batches: Batches) -> Iterator[pa.RecordBatch]:
    variants = unpack_records(batches, VARIANT_DTYPE)
    matches = pd.DataFrame(variants[pd.Index(variants["key"]).duplicated(keep=False)])
    matches = matches.sort_values(["doc_id", "line_no"], ignore_index=True).reset_index(
        names="turn"
    )
    is_full_line = matches["gap"] == NO_GAP
    first = matches.groupby("key")["turn"].transform("min")
    first_full_line = (
        matches["turn"]
        .where(is_full_line, len(matches))
        .groupby(matches["key"])
        .transform("min")
    )
    first_with_gap = matches.groupby(["key", "gap"])["turn"].transform("min")
    earliest_match = np.where(
        is_full_line, first, np.minimum(first_full_line, first_with_gap)
    )
    later_rows = np.flatnonzero(earliest_match < matches["turn"])
    sides = (("", later_rows), ("earlier_", earliest_match[later_rows]))
    yield pa.record_batch(
        {
            prefix + name: matches[name].to_numpy()[rows]
            for prefix, rows in sides
            for name in ("doc_id", "line_no")
        }
    )


def _find_candidate_pairs(lines: DataFrame) -> DataFrame:
    n_partitions = choose_partition_count(
        lines.sparkSession, total_text_bytes(lines) / BYTES_PER_WORD
    )
    by_variant = shuffle_records(
        lines,
        _hash_line_variants,
        VARIANT_DTYPE,
        n_partitions,
        likeness=lambda keys, records: keys + records["gap"].astype(np.uint64),
    )
    return by_variant.mapInArrow(
        _pair_with_earliest,
        "doc_id long, line_no int, earlier_doc_id long, earlier_line_no int",
    )


def _verify_candidate_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each document's ``edited`` lines: those confirmed to be within one word edit of their paired line."""

    def verify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            earlier_texts = (
                chunk.rows["earlier_text"].cast(pa.large_binary()).to_pylist()
            )
            is_match = [
                within_one_edit(line.split(), other.split())
                for line, other in zip(chunk.texts, earlier_texts)
            ]
            yield chunk.rows.select(["doc_id", "line_no"]).filter(is_match)

    earlier_lines = lines.toDF(*[f"earlier_{name}" for name in lines.columns])
    pair_texts = pairs.join(earlier_lines, ["earlier_doc_id", "earlier_line_no"]).join(
        lines, ["doc_id", "line_no"]
    )
    verified = pair_texts.mapInArrow(verify, "doc_id long, line_no int")
    return verified.groupBy("doc_id").agg(F.collect_set("line_no").alias("edited"))
