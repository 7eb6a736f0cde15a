"""Tests for deduplication with non-default settings and skewed groups, and for its full output."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, edited, create_docs_df, generate_text
from wattloom.llm import jaccard_join, records, suffix_dedup
from wattloom.llm.components import connected_components
from wattloom.llm.jaccard_join import jaccard_components
from wattloom.llm.line_dedup import remove_repeated_lines
from wattloom.llm.substring_dedup import remove_repeated_passages


def random_texts(
    vocabulary: list[str], max_words: int, n_texts: int = 80
) -> dict[int, str]:
    """Generate random texts by document ID. A small vocabulary yields repeats of every length and alignment."""
    rng = Random(max_words)
    return {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
        for doc_id in range(n_texts)
    }


def test_shuffle_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 1000)

    def emit(batches):
        for doc_ids in (
            chunk
            for batch in batches
            for chunk in np.array_split(batch["doc_id"].to_numpy(), 10)
        ):
            keys = np.where(doc_ids % 3, doc_ids, 0)
            yield keys.astype(np.uint64), records.build_records(
                records.SPAN, doc_id=doc_ids, start=0, end=0
            )

    input_df = spark.range(0, 300_000, 1, 2).toDF("doc_id")
    shuffled_df = records.shuffle_records(
        input_df, emit, records.SPAN, 16, lambda routes, _: routes
    )
    partition_sizes = [
        size
        for _, size in shuffled_df.groupBy("part")
        .agg(F.sum(F.length("payload")))
        .collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 16


def test_row_based_shuffle_returns_same_records_in_one_packet_per_partition(
    spark, monkeypatch
):
    def emit(batches):
        for doc_ids in (batch["id"].to_numpy() for batch in batches):
            yield records.route_by_document(
                records.build_records(
                    records.SPAN, doc_id=doc_ids, start=doc_ids % 7, end=-doc_ids
                )
            )

    def run_shuffle() -> tuple[int, list]:
        packets = records.shuffle_records(
            spark.range(0, 20_000, 1, 20), emit, records.SPAN, 22
        ).toArrow()
        rows = packets.to_batches(max_chunksize=1)
        unpacked = [
            (row["part"][0].as_py(), record)
            for row in rows
            for record in records.unpack_records([row], records.SPAN).tolist()
        ]
        return len(packets), sorted(unpacked)

    n_direct_packets, expected = run_shuffle()
    monkeypatch.setattr(records, "MOST_DIRECT_PARTITIONS", 1)
    assert (n_direct_packets, len(expected)) == (20 * 22, 20_000)
    assert run_shuffle() == (22, expected)


def test_row_based_shuffle_does_not_change_dedup_results(spark, monkeypatch):
    monkeypatch.setattr(records, "MOST_DIRECT_PARTITIONS", 1)
    texts = random_texts(["a", "é", "a", "é", "\n"], 40)
    docs = create_docs_df(spark, texts)

    passage_results = collect_by_id(
        remove_repeated_passages(docs, window=9), "n_words", "n_removed"
    )
    assert passage_results == {
        doc_id: row[:2]
        for doc_id, row in brute_force.repeated_passages(texts, 9).items()
    }
    byte_results = collect_by_id(
        suffix_dedup.remove_repeated_bytes(docs, min_length=22), "n_bytes", "n_removed"
    )
    assert byte_results == {
        doc_id: row[:2] for doc_id, row in brute_force.repeated_bytes(texts, 22).items()
    }
    line_results = collect_by_id(
        remove_repeated_lines(docs, min_words_to_edit=2), "text", "n_lines", "n_removed"
    )
    assert line_results == brute_force.expected_line_dedup(texts, min_words=2)


@pytest.mark.parametrize("window, period", [(9, 9), (9, 1)])
def test_cover_period_does_not_change_results(spark, window, period):
    texts = random_texts(["a", "b"], 30)
    actual = collect_by_id(
        remove_repeated_passages(create_docs_df(spark, texts), window, period),
        "n_words",
        "n_removed",
    )
    assert actual == {
        doc_id: row[:2]
        for doc_id, row in brute_force.repeated_passages(texts, window).items()
    }


def test_passage_removal_preserves_remaining_whitespace(spark):
    texts = {1: "a b c d", 2: " x\ty\na  b\nc z\n\nb c d", 3: "p q r p q r"}
    assert collect_by_id(
        remove_repeated_passages(create_docs_df(spark, texts), window=3),
        "text",
        "spans",
    ) == {
        1: (texts[1], []),
        2: (" x\ty\nz\n\n", [(2, 5), (6, 9)]),
        3: (texts[3], []),
    }


@pytest.mark.parametrize("min_length, crowded_from", [(3, 1000), (22, 1000), (22, 4)])
def test_small_shards_and_hot_anchors_do_not_change_results(
    spark, monkeypatch, min_length, crowded_from
):
    overrides = {
        "SHARD_BYTES": 500,
        "WINDOWS_AT_ONCE": 64,
        "CROWD_SAMPLE": 1,
        "CROWDED_PIECES": crowded_from,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = random_texts(["a", "é"], 60)
    deduped = collect_by_id(
        suffix_dedup.remove_repeated_bytes(create_docs_df(spark, texts), min_length),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )
    actual = {
        doc_id: (*counts, len(spans), brute_force.digest(kept_bytes))
        for doc_id, (*counts, spans, kept_bytes) in deduped.items()
    }
    assert actual == brute_force.repeated_bytes(texts, min_length)


def test_line_dedup_handles_small_vocabulary_and_hot_template(spark):
    texts = random_texts(["a", "b", "c", "a", "b", "c", "\n"], 40)
    texts |= {100 + page: f"page {page} of this site" for page in range(60)}
    result_df = remove_repeated_lines(create_docs_df(spark, texts), min_words_to_edit=2)
    assert collect_by_id(
        result_df, "text", "n_lines", "n_removed"
    ) == brute_force.expected_line_dedup(texts, min_words=2)


def test_tiled_multiplication_finds_all_links_in_large_near_duplicate_group(spark):
    base_text = generate_text(1, 40, 40)
    texts = random_texts(list("abc"), 9) | {
        100 + seed: edited(base_text, seed, 1 + seed % 6) for seed in range(70)
    }
    result_df = jaccard_components(
        create_docs_df(spark, texts), shingle_words=2, threshold=0.75, tile_rows=16
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == brute_force.near_duplicates(texts, 2, 75)


@pytest.mark.parametrize("pivot_part", [2, 10**9], ids=["some pivots", "no pivots"])
def test_disabling_link_counts_does_not_change_components(
    spark, monkeypatch, pivot_part
):
    monkeypatch.setattr(jaccard_join, "PIVOT_PART", pivot_part)
    base_text = generate_text(1, 40, 40)
    texts = random_texts(list("abc"), 9) | {
        100 + seed: edited(base_text, seed, 1 + seed % 6) for seed in range(70)
    }
    for doc_id in range(170, 190):
        texts[doc_id] = edited(texts[doc_id - 1], doc_id, 2)
    texts |= {200: None, 201: "", 202: texts[185]}
    result_df = jaccard_components(
        create_docs_df(spark, texts),
        shingle_words=2,
        threshold=0.75,
        tile_rows=8,
        count_links=False,
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    expected = brute_force.near_duplicates(texts, 2, 75)
    assert collect_by_id(result_df, "n_shingles", "component_id") == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


@pytest.fixture
def n_multiplied_links(monkeypatch):
    """Return a function that counts the links found so far by tile multiplication."""
    products = []
    original_multiply = jaccard_join._multiply_blocks

    def multiply_and_record(*args):
        products.append(original_multiply(*args))
        return products[-1]

    monkeypatch.setattr(jaccard_join, "_multiply_blocks", multiply_and_record)
    return lambda: sum(
        links_df.agg(F.sum("n_links")).first()[0] or 0 for links_df in products
    )


def test_dense_group_is_connected_using_few_pairs(spark, n_multiplied_links):
    texts = {doc_id: f"{generate_text(1, 60)} page{doc_id}" for doc_id in range(2000)}
    result_df = jaccard_components(
        create_docs_df(spark, texts), tile_rows=64, count_links=False
    )
    assert collect_by_id(result_df, "component_id") == dict.fromkeys(texts, (0,))
    assert n_multiplied_links() < len(texts) ** 2 / 50


def test_clique_links_are_counted_without_enumerating_pairs(spark, n_multiplied_links):
    texts = {doc_id: f"{generate_text(1, 60)} page{doc_id}" for doc_id in range(2000)}
    result_df = jaccard_components(create_docs_df(spark, texts), tile_rows=64)
    assert collect_by_id(result_df, "component_id", "n_links") == dict.fromkeys(
        texts, (0, len(texts) - 1)
    )
    assert n_multiplied_links() == 0


def test_links_within_between_and_outside_cliques_are_counted_once(
    spark, n_multiplied_links
):
    base_texts = [
        generate_text(1, 60, 60),
        edited(generate_text(1, 60, 60), 1, 7),
        generate_text(2, 60, 60),
    ]
    texts = {seed: edited(base_texts[seed % 3], seed, seed % 7) for seed in range(240)}
    expected = brute_force.near_duplicates(texts, 2, 75)
    result_df = jaccard_components(
        create_docs_df(spark, texts), shingle_words=2, threshold=0.75, tile_rows=16
    )
    assert collect_by_id(result_df, "n_shingles", "component_id", "n_links") == expected
    assert (
        0
        < n_multiplied_links()
        < 0.75 * sum(n_links for *_, n_links in expected.values())
    )


def test_long_chain_forms_one_component(spark):
    nodes = Random(3).sample(range(20), 20)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(31, 30)]
    result_df = connected_components(
        spark.createDataFrame(edges, "high long, low long").coalesce(1)
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(1, 20), 0) | {31: 30}
