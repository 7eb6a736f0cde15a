"""Run each operator with production settings on the tables in a directory. Reports have one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import mixing
from wattloom.llm.class_model import score_documents, train_class_model
from wattloom.llm.corpus import read_table
from wattloom.llm.jaccard_join import jaccard_components
from wattloom.llm.line_dedup import remove_repeated_lines
from wattloom.llm.phrase_index import PositionalIndex, find_contamination
from wattloom.llm.quality_classifier import score_quality, train_quality_model
from wattloom.llm.quality_rules import evaluate_quality
from wattloom.llm.secret_scan import RULES, find_secrets
from wattloom.llm.stages import plan_mix
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.suffix_dedup import remove_repeated_bytes

GOOD_QUALITY_FROM = 0.3


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = train_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word n-grams seen in earlier documents, and report word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a factorisation machine trained on four of five folds of the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores = score_quality(
        docs, train_quality_model(docs, labels, metadata=["n_chars"])
    )
    predicted = (F.col("score") >= GOOD_QUALITY_FROM).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-word n-gram overlap with the benchmark, with a count and hash of the matched items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return find_contamination(
        index, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics and whether it is an outlier for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    sizes, targets, mix = plan_mix(read_table(spark, data_dir, "documents"))
    sampled_sizes = mix.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    report = (
        mixing.with_targets(sizes, targets)
        .join(sampled_sizes, "doc_id", "left")
        .fillna({"taken": 0})
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one word."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and its live and example counts. Each source is treated as an owner.

    For rules marked ``certain``, the span covers the full match, so an assignment's span includes the keyword.
    """
    docs = read_table(spark, data_dir, "documents")
    kind = F.col("kind")
    certain_kinds = [name for name, rule in RULES.items() if rule.certain]
    start = (
        F.when(kind.isin(certain_kinds), F.col("match_start"))
        .otherwise(F.col("start"))
        .alias("start")
    )
    label = F.concat_ws(":", "kind", start, "end").alias("label")
    span = F.struct(
        start, F.array_position(F.lit(list(RULES)), kind).alias("rule_no"), label
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    all_doc_ids = docs.select(F.col("doc_id").cast("long")).dropna()
    findings = (
        find_secrets(docs)
        .filter("reported")
        .unionByName(all_doc_ids, allowMissingColumns=True)
    )
    return findings.groupBy("doc_id").agg(
        *[F.count_if(kind == name).alias(f"n_{name}") for name in certain_kinds],
        F.sha2(concat_span_labels(F.when(kind.isin(certain_kinds), span)), 256).alias(
            "base_sha256"
        ),
        concat_span_labels(F.when(kind.isNotNull(), span)).alias("spans"),
        *[
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
