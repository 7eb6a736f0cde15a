"""Tests for model training and scoring, and for the quality rules that reject per-source outliers."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    generate_text,
    read_parquet_rows,
)
from wattloom.llm import queries
from wattloom.llm.class_model import _tokenise, score_documents, train_class_model
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.robust_covariance import fit_cohorts

GRAMMAR = (
    ("the", "a", "some"),
    ("cat", "dog", "fox", "owl"),
    ("runs", "sleeps", "eats"),
)


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = Random(0)
    texts = {
        doc_id: " ".join(rng.choice(words) for words in GRAMMAR * 5)
        for doc_id in range(200)
    }
    return train_class_model(create_docs_df(spark, texts), n_classes=6)


def test_exchange_clustering_separates_parts_of_speech(grammar_model):
    ranks = {key: rank for rank, key in enumerate(grammar_model.frequent_words)}
    key_groups = [_tokenise([" ".join(words).encode()])[0][:-1] for words in GRAMMAR]
    classes = [
        {grammar_model.unit_classes[ranks[key]] for key in keys} for keys in key_groups
    ]
    assert len(set().union(*classes)) == sum(map(len, classes))


def test_score_is_log_product_of_transitions_and_emissions(spark, grammar_model):
    texts = {1: "The cat runs", 2: "runs cat the", 3: "the emu runs", 4: None}
    scores = collect_by_id(
        score_documents(create_docs_df(spark, texts), grammar_model, smoothing=0.5),
        "score",
        "n_known",
    )
    ranks = [
        list(grammar_model.frequent_words).index(key)
        for key in _tokenise([b"the cat runs"])[0]
    ]
    class_ids = grammar_model.unit_classes[ranks]
    bigram_counts = grammar_model.class_pairs
    transitions = (bigram_counts[np.roll(class_ids, 1), class_ids] + 0.5) / (
        bigram_counts.sum(axis=1)[np.roll(class_ids, 1)] + 0.5 * 6
    )
    class_mass = bigram_counts.sum(axis=0)[class_ids] + 0.5 * (
        grammar_model.class_words[class_ids] + 1
    )
    emissions = (grammar_model.frequent_counts[ranks] + 0.5) / class_mass
    assert scores[1] == (pytest.approx(np.log10(transitions * emissions).sum()), 4)
    assert scores[1][0] > max(scores[2][0], scores[3][0]) + 2 and (
        scores[3][1],
        scores[4][1],
    ) == (3, 1)


def test_every_word_in_large_vocabulary_is_clustered_by_context(spark):
    # The synthetic words share the same frequency and suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = ([f"{prefix}{i}xx" for i in range(6000)] for prefix in "nv")
    texts = [f"the {noun} sleeps " * 40 for noun in nouns] + [
        f"we {verb} gladly " * 40 for verb in verbs
    ]
    model = train_class_model(create_docs_df(spark, dict(enumerate(texts))))
    eval_texts = {
        doc_id: f"the {word} sleeps" for doc_id, word in enumerate(nouns + verbs)
    }
    scores = collect_by_id(
        score_documents(create_docs_df(spark, eval_texts), model), "score"
    )
    scores = [scores[doc_id][0] for doc_id in eval_texts]
    assert min(scores[: len(nouns)]) > max(scores[len(nouns) :]) + 2


@pytest.mark.parametrize("sweeps", [0, 1])
def test_in_memory_vocabulary_limit_does_not_change_scores(spark, sweeps):
    docs = create_docs_df(
        spark, {doc_id: generate_text(doc_id, 80) for doc_id in range(40)}
    )
    models = [
        train_class_model(docs.filter("doc_id < 30"), 4, vocab_limit, sweeps=sweeps)
        for vocab_limit in (10, 10_000)
    ]
    limited_vocab_scores, full_vocab_scores = (
        collect_by_id(score_documents(docs, model), "n_known", "unigram_score", "score")
        for model in models
    )
    assert len(models[0].frequent_words) == 11 < len(models[1].frequent_words)
    assert limited_vocab_scores == {
        doc_id: pytest.approx(row) for doc_id, row in full_vocab_scores.items()
    }


def test_class_model_outperforms_unigram_model_on_held_out_texts(spark, sample_dir):
    held_out_df = queries.class_model_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_classifier_has_high_per_class_recall_on_held_out_labels(spark, sample_dir):
    predictions = collect_by_id(
        queries.quality_scores(spark, sample_dir).filter("held_out"), "predicted"
    )
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == (quality,)
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            >= 0.9
        )


def test_robust_estimates_tolerate_20_percent_outliers_per_cohort(spark):
    rng, rows = np.random.default_rng(0), []
    for cohort, (mean, correlation) in enumerate([(0, 0.9), (5, -0.6)]):
        points = rng.multivariate_normal(
            [mean] * 2, [[1, correlation], [correlation, 1]], 2000
        )
        points[:400] += (12, -3)
        rows += [(cohort, *point) for point in points.tolist()]
    estimates = fit_cohorts(
        spark.createDataFrame(rows, "cohort long, x0 double, x1 double").coalesce(2),
        [0.01] * 2,
        0.75,
    )
    actual = [
        (row.m0, row.m1, row.l1_0 / np.hypot(row.l1_0, row.l1_1))
        for row in sorted(estimates.collect())
    ]
    assert actual == [
        pytest.approx((0, 0, 0.9), abs=0.08),
        pytest.approx((5, 5, -0.6), abs=0.08),
    ]


def test_outliers_are_detected_per_source_unless_source_is_too_small(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", " | ")

    rows = [(seed, generate_text(seed, 120), "en", "books") for seed in range(400)]
    rows += [(seed, generate_table_text(seed), "en", None) for seed in range(400, 460)]
    outliers = [
        (-1, generate_table_text(1), "en", "books"),
        (-2, generate_text(2, 120), "en", None),
        (-3, generate_table_text(3), "en", "rare"),
    ]
    docs = spark.createDataFrame(
        [*rows, *outliers, (-4, generate_text(4, 120), "xx", "rare")],
        ["doc_id", "text", "lang", "source"],
    )
    assert collect_by_id(
        evaluate_quality(docs.coalesce(2)).filter("NOT kept")
    ).keys() == {-1, -2, -3}


def test_repetition_below_base_threshold_is_rejected_when_cohort_has_none(spark):
    # Deliberately padded synthetic texts: one has 41% duplicate lines and 41% repeated words, the other 64% and 14%.
    repeated_lines_and_words = (
        generate_text(1, 144)
        + "\nsinta kelo maru venda toli raska meno dula pirta nolo" * 10
    )
    repeated_lines = generate_text(2, 144) + "\nsinta" * 24
    docs = create_docs_df(
        spark,
        {seed: generate_text(seed, 144) for seed in range(3, 200)}
        | {1: repeated_lines_and_words, 2: repeated_lines},
    )
    assert collect_by_id(
        evaluate_quality(docs, group_by=()).filter("NOT kept"), "base_failed"
    ) == {1: (False,), 2: (False,)}
