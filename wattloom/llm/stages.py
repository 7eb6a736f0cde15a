"""Pipeline stages from raw documents to a training mix. Each applies one operator's results to its input.

Every stage takes a SparkSession, the documents and the directory of auxiliary tables. All but the last
preserve the input columns and return one row per document. See :mod:`wattloom.llm` for input edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import mixing
from wattloom.llm.corpus import (
    WORD,
    join_document_attributes,
    deduplicate_by_id,
    read_table,
)
from wattloom.llm.jaccard_join import jaccard_components
from wattloom.llm.line_dedup import find_repeated_lines, join_lines_excluding
from wattloom.llm.phrase_index import PositionalIndex
from wattloom.llm.quality_rules import evaluate_quality

# Mix settings: source weights (assigned round-robin), size relative to the corpus, and maximum passes per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return _drop_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated lines and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those with no removed lines pass through unchanged.
    """
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    annotated = join_document_attributes(rows, find_repeated_lines(docs)).withColumn(
        "lines", F.split("row.text", "\n")
    )
    remaining_text = F.when(
        F.size("removed_lines") > 0, join_lines_excluding("lines", "removed_lines")
    )
    cleaned = annotated.select("row", remaining_text.alias("rest"))
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    # Avoid a filter here: predicate pushdown of the word check would evaluate the line removal again.
    output_rows = F.when(F.isnull("rest"), F.array("row")).when(
        F.col("rest").rlike(WORD), F.array(updated_row)
    )
    return cleaned.select(F.inline(output_rows))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts without words are always kept.
    """
    components = jaccard_components(
        docs, shingle_words=5, threshold=0.8, count_links=False
    )
    return _drop_rejected(docs, components.filter("component_id < doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return _drop_rejected(
        docs,
        PositionalIndex.build(docs).search(
            read_table(spark, data_dir, "benchmark"), window=10
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix. Texts without words are excluded.

    ``mix_position`` is the training order and ``mix_pass`` is the document's zero-based pass number.
    Both overwrite any input columns of the same name.
    """
    _, _, mix = plan_mix(docs)
    positions = mix.selectExpr(
        "doc_id", "position AS mix_position", "pass_no AS mix_pass"
    )
    rows = (
        deduplicate_by_id(docs)
        .drop("mix_position", "mix_pass")
        .select("doc_id", F.struct("*").alias("row"))
    )
    return join_document_attributes(rows, positions, "inner").select(
        "row.*", "mix_position", "mix_pass"
    )


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, per-source targets and training mix, using this module's mix settings."""
    sizes = mixing.document_sizes(docs)
    budget = MIX_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0)
    targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), budget, MAX_PASSES
    )
    return sizes, targets, mixing.build_fair_mix(sizes, targets, budget)


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return join_document_attributes(rows, rejected.select("doc_id"), "anti").select(
        "row.*"
    )
