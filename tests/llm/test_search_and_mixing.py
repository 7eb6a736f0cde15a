"""Tests for phrase and proximity search, secret classification by ownership, and source mix ordering."""

import re
from random import Random

import pytest

from tests.llm.brute_force import digest
from tests.llm.corpora import (
    collect_by_id,
    read_documents,
    create_docs_df,
    write_corpus,
)
from tests.support import physical_plan, recorded_writes
from wattloom.llm import mixing, queries
from wattloom.llm.phrase_index import PositionalIndex
from wattloom.llm.secret_scan import find_secrets


def find_match_positions(
    words: list[str], phrase: list[str], slop: int
) -> set[tuple[int, bool]]:
    matches = set()
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining_words = iter(
            enumerate(words[start : start + len(phrase) + slop], start + 1)
        )
        ends = [
            next((end for end, word in remaining_words if word == term), None)
            for term in phrase
        ]
        if None not in ends:
            matches |= {
                (pos, ends[-1] - start == len(phrase)) for pos in range(start, ends[-1])
            }
    return matches


def test_persisted_index_finds_phrase_and_proximity_matches_across_blocks(
    spark, tmp_path
):
    rng = Random(0)
    docs = {
        doc_id: rng.choices("aaabbcd", k=rng.randint(0, 25)) for doc_id in range(60)
    }
    items = {str(i): rng.choices("abcd", k=2 + i) for i in range(7)}
    PositionalIndex.build(
        create_docs_df(
            spark, {doc_id: " ".join(words) for doc_id, words in docs.items()}
        ),
        str(tmp_path / "index"),
    )
    benchmark = spark.createDataFrame(
        [(item_id, "-".join(item_words)) for item_id, item_words in items.items()],
        "item_id string, text string",
    )
    matches = PositionalIndex(spark, str(tmp_path / "index")).search(
        benchmark.coalesce(1), window=4, slop=2, block_bytes=30
    )
    actual = [
        (row.doc_id, row.item_id, pos, row.exact)
        for row in matches.collect()
        for pos in range(row.start, row.end)
    ]
    expected = {
        (doc_id, item_id, *match)
        for doc_id, words in docs.items()
        for item_id, item_words in items.items()
        for start in range(max(len(item_words) - 3, 1))
        for match in find_match_positions(words, item_words[start : start + 4], 2)
    }
    assert sorted(actual) == sorted(expected)


def test_secrets_are_classified_by_ownership(spark):
    # All of these credentials are fake test values.
    example_secret = "k3Jx9QpL2m"
    private_secret = "Zq8vN1rT5w"
    shared_secret = "Hh4uY7eD0s"
    unique_token = "a1B2c3D4" * 3
    common_token = "z9Y8x7W6" * 3
    rows = [
        (
            1,
            f"token={example_secret} secret: {private_secret} {unique_token} {common_token}",
            "ann",
            "shop",
        ),
        (
            2,
            f"é😀 password={private_secret} password={private_secret} db://me:{shared_secret}@host",
            "ann",
            "blog",
        ),
        (
            3,
            f"token={example_secret} token={shared_secret} {common_token} {'unbelievably' * 2}",
            "bob",
            "shop",
        ),
        (4, f"token={example_secret} {common_token} apikey=your_key_here", None, None),
    ]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "account", "repo"]).coalesce(
        1
    )
    findings = find_secrets(docs, owner="account", repository="repo").collect()
    classifications = {
        rows[row.doc_id - 1][1][row.start : row.end]: row[-4:]
        for row in findings
        if row.kind != "login"
    }
    assert classifications == {
        example_secret: (3, 3, "example", True),
        private_secret: (2, 1, "live", True),
        shared_secret: (2, 2, "shared", True),
        unique_token: (1, 1, "live", True),
        common_token: (3, 3, "example", False),
        "unbelievably" * 2: (1, 1, "placeholder", False),
        "your_key_here": (1, 1, "placeholder", True),
    }
    assert [
        rows[1][1][row.start : row.end] for row in findings if row.kind == "login"
    ] == [shared_secret]
    assert private_secret not in str(findings)


def test_assignment_span_covers_keyword_through_end_of_value(spark, tmp_path):
    # All of these credentials are fake test values.
    cases = {
        "token=abcdef": (1, 0, 0, "assign:0:12", ""),
        "token=abcde secret=token:abcdef": (0, 0, 0, "", ""),
        "token=abc é😀 my_PassWord' : 'hunter22'": (1, 0, 0, "assign:16:37", ""),
        f"api_key={'0f' * 12} secret:AKIA{'Q7' * 8}": (
            2,
            1,
            1,
            "assign:0:32,hex:8:32,assign:33:60,access:40:60",
            "",
        ),
        "passwd=abcdef db://me:Hh4uY7eD0s@host": (
            1,
            0,
            0,
            "assign:0:13",
            ",login:22:32",
        ),
        None: (0, 0, 0, "", ""),
    }
    corpus_dir = write_corpus(tmp_path, list(cases), odd_rows=False)
    actual = collect_by_id(
        queries.secret_spans(spark, corpus_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    docs = read_documents(corpus_dir)
    assert {docs[doc_id]["text"]: row for doc_id, row in actual.items()} == {
        text: (*counts, digest(definite_spans), definite_spans + extra_spans)
        for text, (*counts, definite_spans, extra_spans) in cases.items()
    }


def test_every_mix_segment_follows_weights_regardless_of_partitioning(spark):
    def build_mix(n_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        sizes = session.range(0, 3000, 1, n_partitions).selectExpr(
            "id AS doc_id",
            "array('web', 'books', NULL, 'web', 'spam')[int(id % 5)] AS source",
            "id % 7 AS size",
        )
        weights = session.sql(
            "SELECT * FROM VALUES ('web', 1), ('books', 2), (NULL, 1), ('absent', 9) AS t(source, weight)"
        )
        return sorted(
            mixing.build_fair_mix(
                sizes, mixing.source_targets(sizes, weights, 6000), 6000
            ).collect()
        )

    mixed_rows = build_mix(7)
    assert mixed_rows == build_mix(2) and [row.position for row in mixed_rows] == list(
        range(len(mixed_rows))
    )
    assert sum(row.size for row in mixed_rows) == pytest.approx(6000, abs=3)
    for segment in range(6):
        rows = [row for row in mixed_rows if row.words_before // 1000 == segment]
        sampled_words = [
            sum(row.size for row in rows if row.source == source)
            for source in ("web", "books", None, "spam")
        ]
        assert sampled_words == pytest.approx([250, 500, 250, 0], abs=12)


@pytest.mark.parametrize(
    "query", [queries.quality_outliers, queries.source_mix, queries.secret_spans]
)
def test_report_plans_avoid_python_execution_and_cross_joins(
    spark, wordless_corpus, query
):
    with recorded_writes() as written_dfs:
        result_df = query(spark, wordless_corpus)
    plans = "".join(map(physical_plan, [*written_dfs, result_df]))
    assert written_dfs and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )
