"""Readers for the exported catalog extracts and the audit log.

Every table is read with its declared schema (no inference). Each read of a Parquet
extract first checks the file's own schema: a missing column or a column of another
type fails it instead of silently yielding NULLs. CSV headers must name the declared
columns in order. A field that JSON rows leave out is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.schemas import DATABASE_CATALOG, INPUT_SCHEMAS, SERVER_CATALOG


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_declared_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare a Parquet footer's schema with the declared one (reads metadata only)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in INPUT_SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               validate: bool = True) -> DataFrame:
    """Read one extract by name from ``base_dir`` with its declared schema."""
    path = table_path(base_dir, name) if fmt == "parquet" else f"{base_dir.rstrip('/')}/{name}"
    if validate and fmt == "parquet":
        check_declared_schema(spark, path, name)
    reader = spark.read.schema(INPUT_SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true") \
            .option("enforceSchema", str(not validate).lower())
    return reader.load(path)


class Tables:
    """Lazy access to the extracts below one folder; each table is read once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark, self.base_dir, self.fmt = spark, base_dir, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]


def load_server_catalog(tables: Tables) -> DataFrame:
    """Rows and distinct rows per (table, instance, capture) of the server extracts.

    The login directory has no capture time, so its captured_at is NULL.
    """
    parts = []
    for name in SERVER_CATALOG:
        df = getattr(tables, name)
        cols = df.columns
        captured = F.col("captured_at") if "captured_at" in cols else F.lit(None).cast("timestamp_ntz")
        # First collapse exact copies (map-side combined), then count per capture.
        copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.groupBy(F.lit(name).alias("table_name"), "instance",
                                    captured.alias("captured_at"))
                     .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_database_catalogs(tables: Tables) -> DataFrame:
    """Rows per (table, instance, capture, database) of the database extracts, in one scan each."""
    parts = [getattr(tables, name)
             .groupBy(F.lit(name).alias("table_name"), "instance", "captured_at", "database_name")
             .agg(F.count(F.lit(1)).alias("rows")) for name in DATABASE_CATALOG]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
