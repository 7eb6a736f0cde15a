"""Compare each report with its brute-force reference on the sample, edge-case, wordless and empty corpora."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction
from math import isfinite

import pytest

from tests.llm import brute_force
from tests.llm.corpora import read_documents, read_parquet_rows
from wattloom.llm import queries

REPORTS = [
    query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def report(spark, corpus):
    """Run all reports concurrently.

    Yields a function that validates a report's column types and returns those columns keyed by ``doc_id``.
    """

    def run_query(query):
        result_df = query(spark.newSession(), corpus)
        return result_df.dtypes, result_df.collect()

    def get_report_columns(query, schema: str) -> dict[int, tuple]:
        dtypes, rows = futures[query].result()
        expected_dtypes = [
            ("doc_id", "bigint"),
            *(tuple(field.split()) for field in schema.split(", ")),
        ]
        assert dtypes[: len(expected_dtypes)] == expected_dtypes
        assert len({row.doc_id for row in rows}) == len(rows)
        return {row.doc_id: tuple(row[1 : len(expected_dtypes)]) for row in rows}

    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in REPORTS}
        yield get_report_columns


def test_class_model_scores(report, texts):
    schema = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    actual = report(queries.class_model_scores, schema)
    expected = brute_force.unigram_scores(texts)
    assert {doc_id: row[:4] for doc_id, row in actual.items()} == {
        doc_id: row[:4] for doc_id, row in expected.items()
    }
    for doc_id, (*_, base_score, score) in actual.items():
        assert base_score == pytest.approx(expected[doc_id][4], rel=1e-10)
        assert isfinite(score) and score < 0


def test_repeated_passages(report, texts):
    actual = report(
        queries.repeated_passages,
        "n_words bigint, n_removed bigint, kept_sha256 string",
    )
    assert actual == brute_force.repeated_passages(texts)


def test_quality_scores(report, texts):
    actual = report(
        queries.quality_scores, "held_out boolean, score double, predicted int"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (brute_force.assign_fold(doc_id, 5) == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_benchmark_contamination(report, texts, corpus):
    schema = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_parquet_rows(corpus, "benchmark")
    ]
    assert report(
        queries.benchmark_contamination, schema
    ) == brute_force.expected_contamination(texts, benchmark_items)


def test_quality_outliers(report, texts):
    counts_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = report(
        queries.quality_outliers, f"{counts_schema}, base_failed boolean, kept boolean"
    )
    expected = {doc_id: brute_force.statistics(text) for doc_id, text in texts.items()}
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    assert all(
        kept is not None and not (base_failed and kept)
        for *_, base_failed, kept in actual.values()
    )


def test_source_mix(report, texts, corpus):
    actual = report(
        queries.source_mix,
        "size bigint, source_size bigint, target double, taken bigint",
    )
    assert actual.keys() == texts.keys()
    sources = {doc_id: row["source"] for doc_id, row in read_documents(corpus).items()}
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_by_source = Counter()
    for doc_id, (size, _, _, sampled_words) in actual.items():
        assert size == len(brute_force.words(texts[doc_id])) and sampled_words in (
            0,
            size,
            2 * size,
        )
        source_sizes[sources[doc_id]] += size
        sampled_by_source[sources[doc_id]] += sampled_words
        max_doc_sizes[sources[doc_id]] = max(max_doc_sizes[sources[doc_id]], size)
    targets = brute_force.expected_source_targets(source_sizes)
    for doc_id, source in sources.items():
        assert actual[doc_id][1:3] == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_by_source[source] - targets[source]) <= max_doc_sizes[source]


def test_near_duplicates(report, texts):
    actual = report(
        queries.near_duplicates,
        "n_shingles bigint, component_id bigint, n_links bigint",
    )
    assert actual == brute_force.near_duplicates(texts)


def test_repeated_lines(report, texts):
    actual = report(
        queries.repeated_lines, "text string, n_lines bigint, n_removed bigint"
    )
    assert actual == brute_force.expected_line_dedup(texts)


def test_secret_spans(report, texts):
    actual = report(
        queries.secret_spans,
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    )
    expected = {
        doc_id: brute_force.summarise_definite_secrets(text)
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    for *_, base_sha256, spans in actual.values():
        definite_spans = [
            span
            for span in spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert brute_force.digest(",".join(definite_spans)) == base_sha256


def test_repeated_bytes(report, texts):
    actual = report(
        queries.repeated_bytes,
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    assert actual == brute_force.repeated_bytes(texts)
