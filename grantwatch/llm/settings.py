"""Where tokenizer files lie, and how executors get them."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_file(spark: SparkSession, path: str) -> str:
    """Ship a local file to the executors; tasks open it with ``SparkFiles.get(name)``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
