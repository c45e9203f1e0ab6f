"""Corpus preparation: from raw documents to token-id files.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept. Every result is written to the shared folder and read back, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantwatch.llm.decontamination import drop_contaminated
from grantwatch.llm.mixture import STANDARD_MIX, sample_mixture
from grantwatch.llm.near_duplicates import near_duplicate_components
from grantwatch.llm.quality_classifier import KEEP_SCORE, score_quality, train_quality_model
from grantwatch.llm.storage import stored
from grantwatch.llm.token_files import tokenize_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).filter(f"quality_score >= {KEEP_SCORE}").drop("quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Rows without doc_id cannot be told apart and all stay. Of rows that repeat a
    doc_id, one more like an earlier document takes the others with it.
    """
    gone = near_duplicate_components(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def sample_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that source, language and topic reach the standard mix."""
    return sample_mixture(docs, STANDARD_MIX).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token-id files and list what they hold."""
    return tokenize_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", sample_mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
