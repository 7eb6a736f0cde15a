"""Distributed exchange clustering for class bigram models (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Every word is reassigned based on its own contexts. Bigram counts and class assignments are tables, which
each round joins and aggregates into per-word neighbour counts by class. Words are hash-partitioned into
shards (the ``lane`` column), and each shard moves its words to the classes that most increase the likelihood.
Shards can't see each other's concurrent moves, so only half of the words move before the counts are
recomputed. A round that lowers the likelihood is rolled back and retried with fewer words at a time.

Maximising likelihood alone would overfit rare words. A word is therefore assigned a non-default class
only if the gain exceeds the cost of encoding that class: the logarithm of the number of classes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    changes,
    from_lists,
    lengths_to_offsets,
    slice_by_weight,
    unique_counts,
    to_lists,
)
from wattloom.llm.corpus import checkpoint_to_scratch
from wattloom.llm.records import (
    Batches,
    RoutedRecords,
    build_records,
    shuffle_records,
    unpack_records,
)
from wattloom.llm.words import mix64

# Key of the token that separates texts. It is the only member of the class with the same id.
BOUNDARY = 0
# Broadcast words are identified by rank, which compresses well, and all other words by key.
PAIR_DTYPE = np.dtype(
    [("word", "i8"), ("neighbour", "i8"), ("precedes", "u1"), ("count", "i4")]
)
# Words more frequent than this are salted, so their bigrams are counted by several tasks.
TOKENS_PER_STRIPE = 1 << 15
WORDS_PER_LANE, TOKENS_PER_LANE = 1 << 16, 1 << 20
MIN_SHARDS = 32
# Rolled-back rounds are split in half until a sweep would take this many rounds.
MAX_ROUNDS = 8
# Infrequent words are reassigned in batches, limited by word count and by approximate share of an average class's tokens.
WORDS_AT_ONCE, SHARE_AT_ONCE = 512, 1 / 64
MEMBERS_SCHEMA = "lane long, word array<long>, rank array<long>, class array<long>"


def choose_shard_count(n_words: int, n_tokens: int) -> int:
    return max(
        MIN_SHARDS, n_words // WORDS_PER_LANE + 1, n_tokens // TOKENS_PER_LANE + 1
    )


def count_contexts(
    texts: DataFrame,
    tokenise: Callable[[Batches], Iterable[np.ndarray]],
    frequent_words: np.ndarray,
    frequent_counts: np.ndarray,
    n_shards: int,
) -> DataFrame:
    """Count every word's neighbours in the boundary-terminated key sequences that ``tokenise`` yields.

    Each ``block`` has a ``content`` row covering one shard's words and some salt buckets of frequent words. Neighbours
    in ``frequent_words`` are indexed by rank. Additional rows list the others (``wanted``) to look up in each shard (``lane``).
    """
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (frequent_words, frequent_counts)
    )
    n_frequent = len(frequent_words)

    def count_bigrams(batches: Batches) -> Iterator[RoutedRecords]:
        word_index = pd.Index(broadcast_vocab.value[0])
        n_salts_by_rank = np.append(
            broadcast_vocab.value[1] // TOKENS_PER_STRIPE + 1, 1
        )
        for keys in tokenise(batches):
            codes, words = pd.factorize(keys)
            ranks = word_index.get_indexer(words)
            ids = np.where(ranks < 0, words, ranks)
            n_salts = n_salts_by_rank[ranks].astype(np.uint64)
            order = np.argsort(ids)
            codes = np.argsort(order)[codes]
            ids = ids[order]
            n_salts = n_salts[order]
            shards = _assign_shards(words[order], n_shards).view(np.uint64)
            pairs, counts = unique_counts(np.roll(codes, 1) * len(ids) + codes)
            pair_codes = np.divmod(pairs, len(ids))
            hashes = mix64(ids.view(np.uint64))
            for side, (word_codes, neighbour_codes) in enumerate(
                (pair_codes, pair_codes[::-1])
            ):
                partition_keys = (
                    shards[word_codes] + hashes[neighbour_codes] % n_salts[word_codes]
                )
                yield partition_keys, build_records(
                    PAIR_DTYPE,
                    word=ids[word_codes],
                    neighbour=ids[neighbour_codes],
                    precedes=side,
                    count=counts,
                )

    def build_context_block(batches: Batches) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block = batches[0]["part"][0].as_py()
        pairs = unpack_records(batches, PAIR_DTYPE)
        batches.clear()
        (word_codes, words, _), (neighbour_codes, neighbours, lookup_indices) = (
            factorise_by_shard(pairs["word"]),
            factorise_by_shard(pairs["neighbour"]),
        )
        is_self_loop = pairs["word"] == pairs["neighbour"]
        self_loops = (
            np.bincount(
                word_codes[is_self_loop], pairs["count"][is_self_loop], len(words)
            ).astype(np.int64)
            // 2
        )
        cells = (2 * word_codes + pairs["precedes"]) * len(neighbours) + neighbour_codes
        cells = cells[~is_self_loop]
        counts = pairs["count"][~is_self_loop]
        del pairs, word_codes, neighbour_codes
        cells, counts = _sum_by_key(cells, counts)
        lookup_keys = neighbours[lookup_indices < 0]
        lookup_indices[lookup_indices < 0] = n_frequent + np.arange(len(lookup_keys))
        lengths = np.bincount(cells // len(neighbours), minlength=2 * len(words))
        content = _serialise_arrays(
            words,
            self_loops,
            lengths,
            lookup_indices.astype(np.int32)[cells % len(neighbours)],
            counts,
        )
        rows = [{"block": block, "content": content}]
        rows += [
            {
                "block": block,
                "lane": shard,
                "wanted": lookup_keys[shard_slice].tobytes(),
            }
            for shard, shard_slice in _cuts(lookup_keys, n_shards)
        ]
        field_types = {
            "block": pa.int64(),
            "content": pa.binary(),
            "lane": pa.int64(),
            "wanted": pa.binary(),
        }
        yield pa.RecordBatch.from_pylist(rows, pa.schema(field_types))

    def factorise_by_shard(
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the distinct words in shard order. Return the codes, keys and ranks (-1 for rare words)."""
        codes, ids = pd.factorize(ids)
        ranks = np.where((ids >= 0) & (ids < n_frequent), ids, -1)
        keys = np.where(ranks < 0, ids, broadcast_vocab.value[0][ranks])
        order = np.argsort(_assign_shards(keys, n_shards))
        return np.argsort(order)[codes], keys[order], ranks[order]

    schema = "block long, content binary, lane long, wanted binary"
    return checkpoint_to_scratch(
        shuffle_records(texts, count_bigrams, PAIR_DTYPE, n_shards).mapInArrow(
            build_context_block, schema
        ),
        "word-contexts",
    )


def cluster_words(
    contexts: DataFrame,
    classes: DataFrame,
    get_default_classes: Callable,
    n_shards: int,
    n_classes: int,
    sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run ``sweeps`` exchange passes over all words. Return the updated ``classes`` and the class bigram counts.

    ``classes`` contains each ``word``, its ``rank`` among the broadcast words or -1, and its ``class``.
    ``get_default_classes`` maps an array of words to their default, context-independent classes.
    """

    def pack_shard_members(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word")
        return _build_members_table(
            rows["lane"][0].as_py(),
            *(rows[name].to_numpy() for name in ("word", "rank", "class")),
        )

    classes_by_shard = classes.withColumn(
        "lane", F.pmod(F.shiftright("word", 32), F.lit(n_shards))
    ).groupBy("lane")
    members = checkpoint_to_scratch(
        classes_by_shard.applyInArrow(pack_shard_members, MEMBERS_SCHEMA),
        "word-classes",
    )
    shards = _aggregate_contexts(contexts, members, n_shards, n_classes)
    pairs = _count_class_pairs(shards, n_classes)
    for sweep in range(sweeps):
        pending_rounds = [(1, 2), (0, 2)]
        while pending_rounds:
            round_id, n_rounds = pending_rounds.pop()
            candidate_members = _reassign_classes(
                shards, pairs, get_default_classes, sweep, round_id, n_rounds
            )
            candidate_shards = _aggregate_contexts(
                contexts, candidate_members, n_shards, n_classes
            )
            candidate_pairs = _count_class_pairs(candidate_shards, n_classes)
            gain = class_log_likelihood(candidate_pairs) - class_log_likelihood(pairs)
            if gain > 0:
                members = candidate_members
                shards = candidate_shards
                pairs = candidate_pairs
            elif gain < 0 and n_rounds < MAX_ROUNDS:
                pending_rounds += [
                    (round_id, 2 * n_rounds),
                    (round_id + n_rounds, 2 * n_rounds),
                ]
    return _explode_members(members), pairs


def collect_frequent_word_classes(classes: DataFrame) -> np.ndarray:
    """Collect the classes of the broadcast words in rank order. The boundary comes first, even for an empty corpus."""
    frequent_classes = (
        classes.where("rank > 0").select("rank", "class").toArrow().sort_by("rank")
    )
    return np.append(BOUNDARY, frequent_classes["class"].to_numpy()).astype(np.int32)


def class_log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=0)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _assign_shards(words: np.ndarray, n_shards: int) -> np.ndarray:
    return (words >> 32) % n_shards


def _cuts(words: np.ndarray, n_shards: int) -> list[tuple[int, slice]]:
    """Return a ``(shard, slice)`` pair for each shard in ``words``, which must be sorted by shard."""
    shards, sizes = unique_counts(_assign_shards(words, n_shards))
    return [
        (shard, slice(*bounds))
        for shard, bounds in zip(
            shards.tolist(), pairwise(lengths_to_offsets(sizes).tolist())
        )
    ]


def _serialise_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise integer arrays to a compressed Arrow stream, downcasting non-negative ones to the smallest type that fits."""
    downcast = [
        (
            array
            if array.min(initial=0) < 0
            else array.astype(np.min_scalar_type(array.max(initial=0)))
        )
        for array in arrays
    ]
    batch = pa.record_batch(
        {
            str(index): to_lists(array, [len(array)])
            for index, array in enumerate(downcast)
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_arrays(content: pa.BinaryScalar) -> list[np.ndarray]:
    stream = pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [
        _flatten_lists(column).astype(np.int64) for column in stream.read_all().columns
    ]


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].to_numpy()


def _build_members_table(
    shard: int, words: np.ndarray, ranks: np.ndarray, classes: np.ndarray
) -> pa.Table:
    lists = [to_lists(values, [len(words)]) for values in (words, ranks, classes)]
    return pa.table([[shard], *lists], ["lane", "word", "rank", "class"])


def _explode_members(members: DataFrame) -> DataFrame:
    return members.select(F.inline(F.arrays_zip("word", "rank", "class")))


def _aggregate_contexts(
    contexts: DataFrame, members: DataFrame, n_shards: int, n_classes: int
) -> DataFrame:
    """Return one row per shard, with its words' neighbour counts by side and class, and partial class bigram counts (``pairs``)."""
    broadcast_classes = contexts.sparkSession.sparkContext.broadcast(
        collect_frequent_word_classes(_explode_members(members))
    )
    width = 2 * n_classes
    class_dtype = np.min_scalar_type(n_classes)

    def look_up_classes(shard_members: pa.Table, requests: pa.Table) -> pa.Table:
        word_index = pd.Index(_flatten_lists(shard_members["word"]))
        classes = _flatten_lists(shard_members["class"]).astype(class_dtype)
        lookup_keys = (
            np.frombuffer(keys, np.int64) for keys in requests["wanted"].to_pylist()
        )
        matched_classes = pa.array(
            [classes[word_index.get_indexer(keys)].tobytes() for keys in lookup_keys],
            pa.binary(),
        )
        return requests.select(["block", "lane"]).append_column(
            "classes", matched_classes
        )

    def sum_by_class(block: pa.Table, responses: pa.Table) -> pa.Table:
        words, self_loops, lengths, lookup_indices, counts = _deserialise_arrays(
            block["content"][0]
        )
        rare_classes = np.frombuffer(
            b"".join(responses.sort_by("lane")["classes"].to_pylist()), class_dtype
        )
        cells = (
            np.repeat(np.arange(len(lengths)) * n_classes, lengths)
            + np.append(broadcast_classes.value, rare_classes)[lookup_indices]
        )
        totals = np.bincount(cells, counts, len(words) * width).reshape(-1, width)
        rows = []
        for shard, shard_slice in _cuts(words, n_shards):
            cells = np.flatnonzero(totals[shard_slice] > 0)
            cell_deltas = np.diff(cells, prepend=0)
            counts = totals[shard_slice].ravel()[cells].astype(np.int64)
            rows.append(
                {
                    "lane": shard,
                    "content": _serialise_arrays(
                        words[shard_slice], self_loops[shard_slice], cell_deltas, counts
                    ),
                }
            )
        return pa.Table.from_pylist(rows)

    def merge_partial_counts(
        shard_members: pa.Table, partial_counts: pa.Table
    ) -> pa.Table:
        words, ranks, classes = (
            _flatten_lists(shard_members[name]) for name in ("word", "rank", "class")
        )
        word_index = pd.Index(words)
        self_loops = np.zeros(len(words), np.int64)
        cell_counts = [np.empty((2, 0), np.int64)]
        for keys, partial_self_loops, cell_deltas, counts in map(
            _deserialise_arrays, partial_counts["content"]
        ):
            positions, (word_codes, cells) = word_index.get_indexer(keys), np.divmod(
                cell_deltas.cumsum(), width
            )
            self_loops[positions] += partial_self_loops
            cell_counts.append((positions[word_codes] * width + cells, counts))
        cells, counts = _sum_by_key(*map(np.concatenate, zip(*cell_counts)))
        pairs = np.bincount(
            classes[cells // width] * width + cells % width, counts, n_classes * width
        )
        pairs = pairs.reshape(n_classes, width)[:, :n_classes] + np.diag(
            np.bincount(classes, self_loops, n_classes)
        )
        content = _serialise_arrays(
            words, ranks, classes, self_loops, np.diff(cells, prepend=0), counts
        )
        pairs = to_lists(pairs.astype(np.int64).ravel(), [pairs.size])
        return pa.table(
            {"lane": shard_members["lane"], "content": [content], "pairs": pairs}
        )

    def apply_cogrouped(
        left: DataFrame, right: DataFrame, key: str, combine: Callable, schema: str
    ) -> DataFrame:
        left = left.select(*[F.col(name).alias(name) for name in left.columns])
        return (
            left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(combine, schema)
        )

    requests = contexts.where("lane IS NOT NULL").select("lane", "block", "wanted")
    responses = apply_cogrouped(
        members.drop("rank"),
        requests,
        "lane",
        look_up_classes,
        "block long, lane long, classes binary",
    )
    blocks = contexts.where("lane IS NULL").select("block", "content")
    partial_counts = apply_cogrouped(
        blocks, responses, "block", sum_by_class, "lane long, content binary"
    )
    shards = apply_cogrouped(
        members,
        partial_counts,
        "lane",
        merge_partial_counts,
        "lane long, content binary, pairs array<long>",
    )
    return checkpoint_to_scratch(shards, "class-contexts")


def _count_class_pairs(shards: DataFrame, n_classes: int) -> np.ndarray:
    totals = np.zeros(n_classes**2, np.int64)
    for cell, total in (
        shards.select(F.posexplode("pairs"))
        .where("col > 0")
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        totals[cell] = total
    return totals.reshape(n_classes, n_classes)


def _reassign_classes(
    shards: DataFrame,
    class_pairs: np.ndarray,
    get_default_classes: Callable,
    sweep: int,
    round_id: int,
    n_rounds: int,
) -> DataFrame:
    """Reassign the words of one round and return all class assignments. Each sweep rehashes words into rounds."""
    n_classes = len(class_pairs)
    max_batch_tokens = max(1, int(SHARE_AT_ONCE * class_pairs.sum() / n_classes))

    def reassign_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, content in (row for batch in batches for row in zip(*batch.columns)):
            words, ranks, classes, self_loops, cell_deltas, counts = (
                _deserialise_arrays(content)
            )
            pairs = class_pairs.astype(float)
            class_totals = class_pairs.sum(axis=0).astype(float)
            neighbours = np.bincount(
                cell_deltas.cumsum(), counts, len(words) * 2 * n_classes
            ).reshape(-1, 2, n_classes)
            word_counts = neighbours[:, 0].sum(axis=1).astype(np.int64) + self_loops
            round_ids = mix64(words.view(np.uint64) + np.uint64(sweep)) % n_rounds
            candidates = np.flatnonzero((round_ids == round_id) & (words != BOUNDARY))
            candidates = candidates[np.argsort(-word_counts[candidates], kind="stable")]
            for batch_slice in slice_by_weight(
                np.maximum(
                    word_counts[candidates], -(-max_batch_tokens // WORDS_AT_ONCE)
                ),
                max_batch_tokens,
            ):
                indices = candidates[batch_slice]
                classes[indices] = _exchange(
                    pairs,
                    class_totals,
                    neighbours[indices],
                    self_loops[indices],
                    classes[indices],
                    get_default_classes(words[indices]),
                )
            yield from _build_members_table(
                shard.as_py(), words, ranks, classes
            ).to_batches()

    return checkpoint_to_scratch(
        shards.select("lane", "content").mapInArrow(reassign_partition, MEMBERS_SCHEMA),
        "word-classes",
    )


def _exchange(
    pairs: np.ndarray,
    class_totals: np.ndarray,
    neighbours: np.ndarray,
    self_loops: np.ndarray,
    old_classes: np.ndarray,
    default_classes: np.ndarray,
) -> np.ndarray:
    """Return the best class for each word in a batch, updating ``pairs`` and ``class_totals`` in place."""
    successors, predecessors = neighbours[:, 0], neighbours[:, 1]
    gains = _leave_one_out_gains(
        old_classes, pairs, class_totals, successors, predecessors, self_loops
    )
    gains[np.arange(len(old_classes)), default_classes] += np.log(len(pairs) - 1)
    new_classes = 1 + gains[:, 1:].argmax(axis=1)
    changed = new_classes != old_classes
    successors, predecessors, self_loops = (
        successors[changed],
        predecessors[changed],
        self_loops[changed],
    )
    for class_ids, sign in ((old_classes[changed], -1.0), (new_classes[changed], 1.0)):
        cells = (class_ids[:, None] * len(pairs) + np.arange(len(pairs))).ravel()
        rows, columns = (
            np.bincount(cells, side_counts.ravel(), pairs.size).reshape(pairs.shape)
            for side_counts in (successors, predecessors)
        )
        class_self_loops = np.bincount(class_ids, self_loops, len(pairs))
        pairs += sign * (rows + columns.T + np.diag(class_self_loops))
        class_totals += sign * (rows.sum(axis=1) + class_self_loops)
    return new_classes


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _likelihood_gains(
    pairs: np.ndarray,
    class_totals: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain from adding a word to each class, given its neighbour counts by class.

    ``self_loops`` counts how often the word follows itself. Multiple words, one per row, are evaluated independently.
    """
    shape = successors.shape
    successors = np.atleast_2d(successors)
    predecessors = np.atleast_2d(predecessors)
    self_loops = np.atleast_1d(self_loops)
    codes, word_counts = pd.factorize(successors.sum(axis=1) + self_loops)
    gains = -2 * _x_log_x_delta(class_totals, word_counts[:, None])[codes]

    # Rare words have few neighbours and often the same counts, so evaluate each distinct (count, cell) pair once.
    context_counts = np.hstack([successors, predecessors])
    pairs_by_cell = np.vstack([pairs.T, pairs])
    words, cells = _nonzero_indices(context_counts > 0)
    codes, unique_keys = pd.factorize(
        context_counts[words, cells].astype(np.int64) * len(pairs_by_cell) + cells
    )
    cell_gains = _x_log_x_delta(
        pairs_by_cell[unique_keys % len(pairs_by_cell)],
        unique_keys[:, None] // len(pairs_by_cell),
    )
    starts = np.flatnonzero(changes(words))
    gains[words[starts]] += np.add.reduceat(cell_gains[codes], starts)

    words, class_ids = _nonzero_indices(
        (successors > 0) & (predecessors > 0) | (self_loops > 0)[:, None]
    )
    within_class = pairs[class_ids, class_ids]
    outgoing = successors[words, class_ids]
    incoming = predecessors[words, class_ids]
    gains[words, class_ids] += _x_log_x_delta(
        within_class + outgoing, incoming + self_loops[words]
    ) - _x_log_x_delta(within_class, incoming)
    return gains.reshape(shape)


def _leave_one_out_gains(
    old_classes: np.ndarray,
    pairs: np.ndarray,
    class_totals: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute :func:`_likelihood_gains` for words still counted in ``old_classes``, as if each were removed individually."""
    gains = _likelihood_gains(pairs, class_totals, successors, predecessors, self_loops)
    all_words = np.arange(len(old_classes))
    old_class_gains = 2 * _x_log_x_delta(
        class_totals[old_classes], -successors.sum(axis=1) - self_loops
    )
    old_class_gains -= _x_log_x_delta(
        pairs[old_classes, old_classes],
        -successors[all_words, old_classes]
        - predecessors[all_words, old_classes]
        - self_loops,
    )
    for counts, side_counts, opposite_counts in (
        (pairs, successors, predecessors),
        (pairs.T, predecessors, successors),
    ):
        words, class_ids = _nonzero_indices(side_counts > 0)
        cell_counts = counts[old_classes[words], class_ids]
        removed = side_counts[words, class_ids]
        added = opposite_counts[words, old_classes[words]]
        gains[words, class_ids] += _x_log_x_delta(
            cell_counts - removed, added
        ) - _x_log_x_delta(cell_counts, added)
        old_class_gains -= np.bincount(
            words,
            _x_log_x_delta(cell_counts, -removed) * (class_ids != old_classes[words]),
            len(old_classes),
        )
    gains[all_words, old_classes] = old_class_gains
    return gains
