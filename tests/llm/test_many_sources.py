"""Tests for source lookups too large to broadcast: a skewed source is split across tasks and results are unchanged."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from wattloom.llm import corpus, queries


def test_lookup_join_spreads_skewed_source_across_partitions(spark):
    session, n_docs = spark.newSession(), 300_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    docs = session.range(n_docs).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS source"
    )
    sources = session.range(n_docs).toDF("source")
    partition_counts = (
        corpus.join_group_lookup(docs, sources, "source")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == n_docs
    assert max(count for _, count in partition_counts) < n_docs / 8


@pytest.mark.parametrize("query", [queries.quality_outliers, queries.source_mix])
def test_disabling_source_broadcast_does_not_change_results(
    spark, awkward_corpus, monkeypatch, query
):
    expected = collect_rows(query(spark, awkward_corpus))
    monkeypatch.setattr(corpus, "MOST_LOOKUP_ROWS", 0)
    assert_same_rows(query(spark, awkward_corpus), expected)
