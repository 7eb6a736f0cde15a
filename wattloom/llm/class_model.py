"""A class-based bigram language model (Brown et al., 1992), with classes found by exchange clustering.

    P(word | previous word) = P(class | previous class) * P(word | class)

Every word in the training texts is counted, and the vocabulary remains a distributed table. Only the
most frequent words are broadcast; the counts and classes of the rest are looked up with a join, which
therefore has no hot keys. Every word, however rare, is clustered by its own contexts. An out-of-vocabulary
word has no contexts, so it is scored in the class that contains the most words with the same suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import lengths_to_offsets, unique_counts, to_lists
from wattloom.llm.corpus import checkpoint_to_scratch, select_texts
from wattloom.llm.exchange_clustering import (
    BOUNDARY,
    cluster_words,
    count_contexts,
    collect_frequent_word_classes,
    choose_shard_count,
)
from wattloom.llm.records import Batches
from wattloom.llm.words import iter_chunks, hash_ranges, split_words

# Key of the end-of-text token, which also serves as the context for a text's first word.
END = BOUNDARY
# The low bits of a word's key are a hash of its suffix.
N_SUFFIX_BUCKETS = 1 << 10
SUFFIX_BYTES = 2
TOKENS_PER_BATCH = 1 << 21
BANDS_PER_DOUBLING = 8
# Fields for one occurrence of a rare (non-broadcast) word. A neighbour's class is -1 if it is also rare.
RARE_FIELDS = ("place", "word", "class_before", "class_after")


@dataclass(frozen=True)
class ClassModel:
    """Counts of a trained model. Only ``vocabulary`` (``word`` keys, counts and classes) grows with the corpus."""

    vocabulary: DataFrame
    frequent_words: np.ndarray
    frequent_counts: np.ndarray
    # Classes of the frequent words, followed by the out-of-vocabulary class for each suffix bucket.
    unit_classes: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.class_pairs.sum())

    @property
    def n_words(self) -> int:
        return int(self.class_words.sum())


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_broadcast_words: int = 1 << 19,
    sweeps: int = 3,
) -> ClassModel:
    """Count the unigrams and bigrams of all texts, and cluster the vocabulary into ``n_classes``.

    Words are lower-cased (ASCII only), and every text, even a null or empty one, gets an end token. Each class
    is seeded with one of the most frequent words; the remaining words are initially assigned by suffix. The
    ``n_broadcast_words`` most frequent words, and at least the seeds, are broadcast; this affects neither classes nor scores.
    An empty corpus gives an empty vocabulary. See :mod:`wattloom.llm` for how malformed rows are handled.
    """
    if n_classes < 2 or n_broadcast_words < 0:
        raise ValueError(
            "a model needs two classes, and can't hold a negative number of words"
        )
    texts = select_texts(docs)
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    vocabulary = checkpoint_to_scratch(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    words, counts = _most_frequent_words(
        vocabulary, max(n_broadcast_words, n_classes - 1)
    )
    broadcast_words = texts.sparkSession.sparkContext.broadcast(words)

    def get_default_classes(keys: np.ndarray) -> np.ndarray:
        return _initial_classes(keys, n_classes)

    def initialise_classes(batches: Batches) -> Iterator[pa.RecordBatch]:
        word_index = pd.Index(broadcast_words.value)
        for batch in batches:
            keys = batch["word"].to_numpy()
            ranks = word_index.get_indexer(keys)
            initial_classes = np.where(
                (ranks >= 0) & (ranks < n_classes), ranks, get_default_classes(keys)
            )
            yield pa.record_batch(
                {"word": keys, "rank": ranks, "class": initial_classes}
            )

    n_shards = choose_shard_count(
        *vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    )
    contexts = count_contexts(texts, _iter_token_batches, words, counts, n_shards)
    classes = checkpoint_to_scratch(
        vocabulary.mapInArrow(initialise_classes, "word long, rank long, class long"),
        "word-classes",
    )
    classes, class_pairs = cluster_words(
        contexts, classes, get_default_classes, n_shards, n_classes, sweeps
    )

    suffix_counts = np.zeros((N_SUFFIX_BUCKETS, n_classes), np.int64)
    for suffix, class_id, n_words in (
        classes.groupBy(F.pmod("word", F.lit(N_SUFFIX_BUCKETS)), "class")
        .count()
        .collect()
    ):
        suffix_counts[suffix, class_id] = n_words
    word_counts = suffix_counts[:, 1:]
    fallback_classes = _initial_classes(np.arange(N_SUFFIX_BUCKETS), n_classes)
    unit_classes = np.append(
        collect_frequent_word_classes(classes),
        np.where(
            word_counts.any(axis=1), 1 + word_counts.argmax(axis=1), fallback_classes
        ),
    )
    vocabulary = vocabulary.join(classes.drop("rank").hint("shuffle_hash"), "word")
    return ClassModel(
        vocabulary, words, counts, unit_classes, class_pairs, suffix_counts.sum(axis=0)
    )


def score_documents(
    docs: DataFrame, model: ClassModel, smoothing: float = 0.5
) -> DataFrame:
    """Compute each document's log10 probability under the model (``score``) and its ``perplexity``.

    ``smoothing`` is added to every transition count and word count, and each class reserves probability for
    one unknown word. Also returns ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training)
    and, as a baseline, ``unigram_score`` under an add-one unigram model. A null or empty text is
    scored on its end token. See :mod:`wattloom.llm` for how malformed rows are handled.
    """
    if smoothing <= 0:
        raise ValueError("without smoothing, unseen words would have no probability")
    smoothed_pairs = model.class_pairs + smoothing
    class_mass = model.class_pairs.sum(axis=0) + smoothing * (model.class_words + 1)
    # A token's log probability, excluding the term for the word's own count.
    transition_scores = np.log10(
        smoothed_pairs / smoothed_pairs.sum(axis=1, keepdims=True) / class_mass
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent_words, model.frequent_counts, model.unit_classes)
    )

    def compute_word_terms(counts: np.ndarray) -> dict[str, np.ndarray]:
        is_known = (counts > 0).astype(np.int64)
        return {
            "n_known": is_known,
            "unigram": np.log10(counts + 1),
            "emitted": np.log10(counts + smoothing),
        }

    def score_frequent(batches: Batches) -> Iterator[pa.RecordBatch]:
        words, counts, classes = broadcast_model.value
        # Pad each lookup array with a trailing sentinel for rare words, whose rank is -1.
        word_index = pd.Index(words)
        classes = np.append(classes[: len(words)], -1)
        padded_transitions = np.pad(transition_scores, (0, 1))
        terms = {
            name: np.append(values, 0)
            for name, values in compute_word_terms(counts).items()
        }
        for chunk in iter_chunks(batches):
            keys, lengths = _tokenise(chunk.texts)
            ranks, doc_starts = (
                word_index.get_indexer(keys),
                lengths_to_offsets(lengths)[:-1],
            )
            token_classes = classes[ranks]
            rare_indices = np.flatnonzero(ranks < 0)
            per_token = {
                "steps": padded_transitions[np.roll(token_classes, 1), token_classes]
            } | {name: terms[name][ranks] for name in terms}
            sums = {
                name: np.add.reduceat(values, doc_starts)
                for name, values in per_token.items()
            }
            rare_tokens = pa.StructArray.from_arrays(
                [
                    rare_indices,
                    keys[rare_indices],
                    token_classes[rare_indices - 1],
                    token_classes[rare_indices + 1],
                ],
                RARE_FIELDS,
            )
            rare_tokens = to_lists(rare_tokens, np.add.reduceat(ranks < 0, doc_starts))
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "n_tokens": lengths,
                    **sums,
                    "rare": rare_tokens,
                }
            )

    def score_rare(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by document and position, so if the preceding word is also rare, it is in the previous row.
        suffix_classes = broadcast_model.value[2][-N_SUFFIX_BUCKETS:]
        last_class = BOUNDARY
        for batch in filter(len, batches):
            doc_ids, keys, prev_classes, next_classes, counts, classes = (
                column.to_numpy() for column in batch.columns
            )
            classes = np.where(
                classes < 0, suffix_classes[keys % N_SUFFIX_BUCKETS], classes
            )
            prev_classes = np.where(
                prev_classes < 0, np.append(last_class, classes[:-1]), prev_classes
            )
            last_class = classes[-1]
            transition_sums = transition_scores[prev_classes, classes] + np.where(
                next_classes < 0, 0, transition_scores[classes, next_classes]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "steps": transition_sums,
                    **compute_word_terms(counts),
                }
            )

    terms_schema = "steps double, n_known long, unigram double, emitted double"
    rare_type = ", ".join(f"{name}: long" for name in RARE_FIELDS)
    schema = (
        f"doc_id long, n_tokens long, {terms_schema}, rare array<struct<{rare_type}>>"
    )
    partial_scores = checkpoint_to_scratch(
        select_texts(docs).mapInArrow(score_frequent, schema), "partial-scores"
    )
    rare_tokens = partial_scores.select("doc_id", F.inline("rare"))
    rare_tokens = rare_tokens.join(
        model.vocabulary.hint("shuffle_hash"), "word", "left"
    ).fillna({"count": 0, "class": -1})
    rare_tokens = rare_tokens.repartition("doc_id").sortWithinPartitions(
        "doc_id", "place"
    )
    rare_tokens = rare_tokens.select(
        "doc_id", "word", "class_before", "class_after", "count", "class"
    )
    rare_terms = rare_tokens.mapInArrow(score_rare, f"doc_id long, {terms_schema}")
    scores = (
        partial_scores.drop("rare")
        .unionByName(rare_terms, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    scores = scores.agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (
            F.sum("unigram")
            - F.sum("n_tokens") * log10(model.n_tokens + model.n_words + 1)
        ).alias("unigram_score"),
        (F.sum("steps") + F.sum("emitted")).alias("score"),
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenise(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys of all texts, including end tokens, and the token count of each text."""
    words = split_words(texts, lower=True)
    suffix_lengths = np.minimum(words.ends - words.starts, SUFFIX_BYTES)
    suffix_buckets = hash_ranges(
        words.data, words.ends - suffix_lengths, suffix_lengths
    ).view(np.int64) & (N_SUFFIX_BUCKETS - 1)
    keys = words.hashes().view(np.int64) & -N_SUFFIX_BUCKETS | suffix_buckets
    return np.insert(keys, words.offsets[1:], END), words.counts() + 1


def _iter_token_batches(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the tokens of whole texts, in batches large enough for effective pre-aggregation."""
    buffer = []
    for chunk in iter_chunks(batches):
        buffer.append(_tokenise(chunk.texts)[0])
        if sum(map(len, buffer)) >= TOKENS_PER_BATCH:
            tokens, buffer = np.concatenate(buffer), []
            yield tokens
    if buffer:
        yield np.concatenate(buffer)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(unique_counts(keys)), ["word", "count"])
        for keys in _iter_token_batches(batches)
    )


def _most_frequent_words(
    vocabulary: DataFrame, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of the end token followed by the ``n_words`` most frequent words.

    A count histogram filters out rare words first, so that no single task receives every partition's top N.
    """
    band = F.floor(BANDS_PER_DOUBLING * F.log2("count")).alias("band")
    histogram = sorted(vocabulary.groupBy(band).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    min_band = next(
        (
            band_id
            for (band_id, _), total in zip(histogram, cumulative_sizes)
            if total > n_words
        ),
        0,
    )
    candidates = vocabulary.where((band >= min_band) | (F.col("word") == END))
    ranked = (
        candidates.orderBy(F.col("word") != END, F.desc("count"), "word")
        .limit(n_words + 1)
        .toArrow()
    )
    if not ranked.num_rows:
        return np.array([END]), np.array([0])
    return ranked["word"].to_numpy(), ranked["count"].to_numpy()


def _initial_classes(keys: np.ndarray, n_classes: int) -> np.ndarray:
    return 1 + keys % N_SUFFIX_BUCKETS % (n_classes - 1)
