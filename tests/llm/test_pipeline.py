"""Test that each stage makes only the changes its operator calls for, and that the pipeline chains the stages."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import read_documents, read_parquet_rows
from wattloom.llm import stages
from wattloom.llm.corpus import read_table

pytestmark = pytest.mark.parametrize("corpus", ["awkward", "empty"], indirect=True)


@pytest.fixture(scope="module")
def output(spark, corpus):
    """Run the pipeline and each stage concurrently on the raw corpus, validating their output schemas.

    Yields a function that returns the output rows of a given step.
    """

    def run_step(step):
        session = spark.newSession()
        docs = read_table(session, corpus, "documents")
        result_df = (
            step(session, corpus)
            if step is corpus_pipeline.run
            else step(session, docs, corpus)
        )
        if step in (corpus_pipeline.run, stages.mix_sources):
            assert result_df.dtypes == [
                *docs.drop("mix_position").dtypes,
                ("mix_position", "bigint"),
                ("mix_pass", "int"),
            ]
        else:
            assert result_df.dtypes == docs.dtypes
        return sorted(
            (row.asDict() for row in result_df.collect()), key=lambda row: row["doc_id"]
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {
            step: pool.submit(run_step, step)
            for step in (corpus_pipeline.run, *dict(corpus_pipeline.STAGES).values())
        }
        yield lambda step: futures[step].result()


@pytest.fixture(scope="module")
def rows(corpus):
    return [row for _, row in sorted(read_documents(corpus).items())]


def texts_by_id(rows: list[dict]) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def apply_line_dedup(rows: list[dict]) -> list[dict]:
    results = brute_force.expected_line_dedup(texts_by_id(rows))
    updates = {
        doc_id: {"text": text, "n_chars": len(text)}
        for doc_id, (text, _, n_removed) in results.items()
        if n_removed
    }
    emptied_ids = {
        doc_id for doc_id in updates if not brute_force.words(updates[doc_id]["text"])
    }
    return [
        row | updates.get(row["doc_id"], {})
        for row in rows
        if row["doc_id"] not in emptied_ids
    ]


def apply_jaccard_dedup(rows: list[dict]) -> list[dict]:
    components = brute_force.near_duplicates(texts_by_id(rows), width=5, percent=80)
    return [row for row in rows if components[row["doc_id"]][1] == row["doc_id"]]


def apply_decontamination(rows: list[dict], corpus: str) -> list[dict]:
    benchmark_items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(corpus, "benchmark")
    ]
    contamination = brute_force.expected_contamination(
        texts_by_id(rows), benchmark_items
    )
    return [row for row in rows if not contamination[row["doc_id"]][-1]]


def test_quality_stage_keeps_clean_texts_unchanged(output, rows):
    actual = output(stages.drop_low_quality)
    clean_rows = [
        row
        for row in rows
        if not brute_force.statistics(row["text"])[-1] and "###" not in row["text"]
    ]
    assert all(row in clean_rows for row in actual)
    assert len(actual) >= 0.95 * len(clean_rows)


def test_line_dedup_stage_matches_brute_force(output, rows):
    assert output(stages.drop_repeated_lines) == apply_line_dedup(rows)


def test_near_duplicate_stage_matches_brute_force(output, rows):
    assert output(stages.drop_near_duplicates) == apply_jaccard_dedup(rows)


def test_decontamination_stage_matches_brute_force(output, rows, corpus):
    assert output(stages.drop_contaminated) == apply_decontamination(rows, corpus)


def test_mixing_stage_assigns_position_to_each_document_occurrence(output, rows):
    mixed_rows = output(stages.mix_sources)
    texts = texts_by_id(rows)
    assert sorted(row["mix_position"] for row in mixed_rows) == list(
        range(len(mixed_rows))
    )
    assert all(
        row["text"] == texts[row["doc_id"]] and brute_force.words(row["text"])
        for row in mixed_rows
    )
    assert set(Counter(row["doc_id"] for row in mixed_rows).values()) <= {
        1,
        2,
    } and bool(mixed_rows) == bool(rows)


def test_each_stage_consumes_previous_stage_output(output, corpus):
    filtered_rows = apply_decontamination(
        apply_jaccard_dedup(apply_line_dedup(output(stages.drop_low_quality))), corpus
    )
    mixed_texts = texts_by_id(output(corpus_pipeline.run))
    assert mixed_texts.items() <= texts_by_id(filtered_rows).items()
    assert len(mixed_texts) >= 0.9 * len(filtered_rows)
