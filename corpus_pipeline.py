"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix sources."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm import stages
from wattloom.llm.corpus import read_table, checkpoint_to_scratch

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
