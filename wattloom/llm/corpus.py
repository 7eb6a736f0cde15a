"""Corpus loading and DataFrame helpers shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.skew import MOST_LOOKUP_ROWS, salted_join
from wattloom.session import overridden
from wattloom.sources.folders import materialize

# A word is a run of any characters except space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, and keep the maximum row per id, ordered by text and then by row JSON.

    The ids are checked for duplicates first, so texts are only shuffled when necessary.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.col("text").cast("string"),
    } | extra_columns
    deduplicated = deduplicate_by_id(
        docs.select(*[column.alias(name) for name, column in columns.items()])
    )
    return deduplicated.withColumn("text", F.coalesce("text", F.lit("")))


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_document_attributes(
    texts: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join small per-document attributes to documents, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(attributes.hint("shuffle_hash"), "doc_id", how)


def join_group_lookup(
    docs: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    n_groups: int | None = None,
) -> DataFrame:
    """Join documents to a lookup table with one small row per group (such as a source), avoiding skew.

    The groups are counted unless ``n_groups`` is given. A small table is broadcast; otherwise hot keys are salted.
    """
    if (groups.count() if n_groups is None else n_groups) <= MOST_LOOKUP_ROWS:
        return docs.join(F.broadcast(groups), key, how)
    return salted_join(docs, groups, [key], "doc_id", how)


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage, and let Spark clean up its shuffle files.

    Downstream steps and their retries read from the checkpoint, so local disks hold only one
    step's shuffle files at a time.
    """
    with overridden(df.sparkSession, FREE_SHUFFLES, "true"):
        return materialize(df, label)
