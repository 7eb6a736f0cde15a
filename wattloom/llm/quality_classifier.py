"""A factorisation machine (Rendle, 2010) for scoring text quality.

The features are hashed words, structural text statistics, and metadata. Each feature has a weight and
a latent vector, and pairwise interactions are dot products of those vectors. The identity

    sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2) / 2

makes scoring linear in the number of features in a text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    unique_counts,
    to_lists,
)
from wattloom.llm.corpus import select_texts
from wattloom.llm.records import Batches
from wattloom.llm.words import GOLDEN, Chunk, iter_chunks, split_words

WORD_BITS = 16
N_METADATA_SLOTS = 1 << 10
SENTENCE_MARKS = ".,;:"
# The fraction of a text in each of these character classes is used as a statistic.
CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    SENTENCE_MARKS,
    "".join(sorted({*punctuation} - {*SENTENCE_MARKS})),
    "\n",
)
N_STATISTICS = len(CHARACTER_CLASSES) + 6
# Each statistic is interpolated between its two nearest knots so that its effect can be nonlinear.
N_KNOTS = 9
FIRST_METADATA_SLOT = 1 << WORD_BITS
FIRST_KNOT = FIRST_METADATA_SLOT + N_METADATA_SLOTS
N_FEATURES = FIRST_KNOT + N_STATISTICS * N_KNOTS
BATCH_ROWS = 64


class SparseRows(NamedTuple):
    """Concatenated sparse feature vectors. Every row has at least one entry."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


@dataclass
class FactorisationMachine:
    """A trained model. ``factors`` has a row per latent dimension and a column per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability, plus the per-entry scaled factors and their row sums used in training."""
        row_starts = lengths_to_offsets(rows.lengths)[:-1]
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = np.add.reduceat(scaled_factors, row_starts, axis=1)
        entry_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->j", scaled_factors, scaled_factors) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(entry_terms, row_starts)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled_factors, factor_sums


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    rank: int = 8,
    steps: int = 600,
    learning_rate: float = 0.1,
    l2_penalty: float = 2.0,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a model to ``labels`` (``doc_id`` and a 0/1 ``label``) using AdaGrad on the logistic loss.

    Up to ``max_examples`` labelled documents, sampled by a hash of their ID, are featurised in Spark,
    and the model is fitted in driver memory. ``metadata`` names additional feature columns; numeric values
    are bucketed by powers of two, and null is its own category. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to the minimum. With no training examples, every score is 0.5.
    """
    texts = _with_metadata_slots(docs, metadata)
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts, "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_examples)
    schema = "doc_id long, label double, features array<int>, values array<float>"
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_build_examples, schema)
        .toArrow()
    )

    model = FactorisationMachine(
        0.0, np.zeros(N_FEATURES), np.zeros((rank, N_FEATURES)), tuple(metadata)
    )
    if examples.num_rows:
        _fit(
            model,
            examples,
            steps,
            learning_rate,
            l2_penalty,
            np.random.default_rng(seed),
        )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return each ``doc_id`` with a ``score``, the probability that its label is 1. Texts are not shuffled.

    A null or empty text is scored on its statistics and metadata. See :mod:`wattloom.llm` for input edge cases.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights, model.factors)
    )

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        local_model = FactorisationMachine(*broadcast_params.value)
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "score": local_model.forward(_featurise(chunk))[0],
                }
            )

    return _with_metadata_slots(docs, model.metadata).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def _with_metadata_slots(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def hash_to_slot(name: str) -> Column:
        value = (
            F.rint(F.log2(name))
            if isinstance(docs.schema[name].dataType, NumericType)
            else F.col(name)
        )
        return FIRST_METADATA_SLOT + F.pmod(
            F.xxhash64(F.lit(name), value), F.lit(N_METADATA_SLOTS)
        )

    return select_texts(
        docs, slots=F.array(*map(hash_to_slot, metadata)).cast("array<long>")
    )


def _featurise(chunk: Chunk) -> SparseRows:
    words = split_words(chunk.texts, lower=True)
    n_docs = len(chunk.texts)
    hashes = words.hashes()
    doc_indices = lengths_to_group_ids(words.counts())
    n_words = np.maximum(words.counts(), 1)
    doc_term_keys, counts = unique_counts(
        doc_indices << WORD_BITS | (hashes >> (64 - WORD_BITS)).view(np.int64)
    )
    term_doc_indices = doc_term_keys >> WORD_BITS
    term_freqs = counts / n_words[term_doc_indices]
    n_distinct = np.bincount(term_doc_indices, minlength=n_docs)

    bigrams = doc_indices[1:] << 32 | ((hashes[:-1] * GOLDEN + hashes[1:]) >> 32).view(
        np.int64
    )
    bigrams, bigram_counts = unique_counts(bigrams[doc_indices[1:] == doc_indices[:-1]])
    n_bytes = np.array([len(text) for text in chunk.texts])
    statistics = [
        np.log2(n_words) / 16,
        np.log2(1 + n_bytes / n_words) / 5,
        n_distinct / n_words,
        np.bincount(term_doc_indices, term_freqs**2, n_docs) ** 0.25,
        np.bincount(bigrams >> 32, bigram_counts - 1, n_docs) / n_words,
        *np.sqrt([_text_ratios(text) for text in chunk.texts]).T,
    ]
    knot_positions = np.clip(np.transpose(statistics), 0, 1) * (N_KNOTS - 1)
    lower_knots = np.minimum(knot_positions.astype(np.int64), N_KNOTS - 2)
    knot_features = FIRST_KNOT + np.arange(N_STATISTICS) * N_KNOTS + lower_knots
    metadata_slots = from_lists(chunk.rows["slots"])[0].to_numpy().reshape(n_docs, -1)
    fixed_features = np.hstack([knot_features, knot_features + 1, metadata_slots])
    fixed_values = np.hstack(
        [
            1 - (knot_positions - lower_knots),
            knot_positions - lower_knots,
            np.ones(metadata_slots.shape),
        ]
    )

    insert_positions = np.repeat(
        lengths_to_offsets(n_distinct)[1:], fixed_features.shape[1]
    )
    features = np.insert(
        doc_term_keys & ((1 << WORD_BITS) - 1), insert_positions, fixed_features.ravel()
    )
    return SparseRows(
        features,
        np.insert(np.sqrt(term_freqs), insert_positions, fixed_values.ravel()),
        n_distinct + fixed_features.shape[1],
    )


def _text_ratios(text: bytes) -> list[float]:
    """Return the fraction of duplicate lines, followed by the fraction of bytes in each character class."""
    lines = text.split(b"\n")
    counts = (
        len(text) - len(text.translate(None, char_class.encode()))
        for char_class in CHARACTER_CLASSES
    )
    return [
        1 - len(set(lines)) / len(lines),
        *(count / max(len(text), 1) for count in counts),
    ]


def _build_examples(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features, values, lengths = _featurise(chunk)
        vectors = {
            "features": features.astype(np.int32),
            "values": values.astype(np.float32),
        }
        list_columns = {
            name: to_lists(flat_values, lengths)
            for name, flat_values in vectors.items()
        }
        yield pa.record_batch(
            {"doc_id": chunk.doc_ids, "label": chunk.rows["label"]} | list_columns
        )


def _fit(
    model: FactorisationMachine,
    examples: pa.Table,
    steps: int,
    learning_rate: float,
    l2_penalty: float,
    rng: np.random.Generator,
) -> None:
    (features, lengths), (values, _) = from_lists(examples["features"]), from_lists(
        examples["values"]
    )
    features = features.to_numpy()
    values = values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    labels = examples["label"].to_numpy()
    id_order = np.argsort(examples["doc_id"].to_numpy())
    # Split each feature's L2 penalty across its occurrences so that only features in the batch need updating.
    feature_counts = np.bincount(features, minlength=N_FEATURES)
    parameters = np.vstack(
        [model.weights, rng.normal(0, 0.01, model.factors.shape) * (feature_counts > 0)]
    )
    model.weights, model.factors = parameters[0], parameters[1:]
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    squared_grad_sums = np.ones(parameters.shape)

    for _ in range(steps):
        batch = id_order[
            rng.choice(len(labels), min(BATCH_ROWS, len(labels)), replace=False)
        ]
        entry_indices = concat_ranges(offsets[batch], lengths[batch])
        rows = SparseRows(
            features[entry_indices].astype(np.int64),
            values[entry_indices],
            lengths[batch],
        )
        scores, scaled_factors, factor_sums = model.forward(rows)
        weight_grads = np.repeat(scores - labels[batch], rows.lengths) * rows.values
        entry_grads = [
            weight_grads,
            *(
                (np.repeat(factor_sums, rows.lengths, axis=1) - scaled_factors)
                * weight_grads
            ),
        ]
        active_features, inverse_indices, batch_counts = np.unique(
            rows.features, return_inverse=True, return_counts=True
        )
        shrinkage = l2_penalty * batch_counts / feature_counts[active_features]
        for param_row, squared_grad_sum, entry_grad in zip(
            parameters, squared_grad_sums, entry_grads
        ):
            gradient = (
                np.bincount(inverse_indices, entry_grad)
                + shrinkage * param_row[active_features]
            )
            squared_grad_sum[active_features] += gradient**2
            param_row[active_features] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sum[active_features])
            )
