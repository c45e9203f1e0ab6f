"""Gap-free increasing row ids per key, without funnelling a key's rows into one task.

A window ``row_number()`` partitioned by instance would sort all of an
instance's rows in a single task; one busy instance can hold a third of the
fleet's rows. Instead the rows are cut into logical buckets that follow the
order (for example run and day): a small aggregate counts rows per
(key, bucket), a window over that count table turns counts into starting
offsets, and each row adds its rank within its bucket. Only one bucket's rows
meet in a task, and everything is a function of the data, so a recomputed
partition (after a lost executor) yields the same ids.

Order columns must break every tie among rows that differ; rows that tie on
every column are identical, so their order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_row_ids(df: DataFrame, keys, order, id_col: str = "id",
                   base: DataFrame | None = None, buckets=None) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... per ``keys`` in ``order`` (plus ``base.base_id`` if given).

    ``order`` holds column names or ascending sort expressions (NULLs first).
    ``buckets`` are expressions that never decrease along ``order`` (by default
    its first column); ``base`` has the key columns and ``base_id``, the largest
    id already used per key (missing keys start at 0).
    """
    keys = list(keys)
    order_exprs = [_col(c) for c in order]
    bucket_exprs = [_col(b) for b in (buckets if buckets is not None else [order[0]])]
    names = [f"_bucket{i}" for i in range(len(bucket_exprs))]
    bucketed = df.select("*", *[b.alias(n) for b, n in zip(bucket_exprs, names)])
    counts = bucketed.groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if base is not None:
        offsets = (offsets.join(base.select(*keys, "base_id"), keys, "left")
                   .withColumn("_start", F.col("_start") + F.coalesce("base_id", F.lit(0)))
                   .drop("base_id"))
    offsets = offsets.drop("_n")
    renamed = offsets.select(*[F.col(c).alias(f"_o{c}") for c in offsets.columns])
    joined = bucketed.join(renamed, [bucketed[k] == F.col(f"_o{k}") for k in keys]
                           + [bucketed[n].eqNullSafe(F.col(f"_o{n}")) for n in names])
    within = Window.partitionBy(*keys, *names).orderBy(*order_exprs)
    out = joined.withColumn(id_col, (F.col("_o_start") + F.row_number().over(within)).cast("bigint"))
    return out.drop(*names, *[f"_o{c}" for c in offsets.columns])
