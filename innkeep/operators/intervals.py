"""Interval operators: overlap islands, bucketed overlap pairs and band pairs.

Closed date ranges [start, end] overlap when a.start <= b.end and b.start <= a.end.

* `islands` labels maximal runs of overlapping ranges per partition key with a
  running maximum.  The window runs over the distinct start values of a key
  (bounded by the calendar span), not over the requests, so a key holding a
  third of all rows still sorts only a few thousand values in one task.
* `overlap_pairs` lists overlapping pairs with an equi-join on the key plus a
  calendar bucket, so rows are compared only with rows that share a bucket;
  each pair is emitted once, in the bucket where its overlap begins.
* `band_pairs` does the same for points within a fixed distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_BUCKET = 7


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """Closed-range overlap test, written exactly as the rule states it."""
    return (a_start <= b_end) & (b_start <= a_end)


def islands(df: DataFrame, keys: Sequence[str], start: str, end: str, out: str = "island") -> DataFrame:
    """Adds `out`, the first start date of the run of overlapping ranges a row belongs to.

    Ranges must satisfy start <= end.  Within a key, rows sorted by start form a
    new run when their start lies after every earlier end.
    """
    reach = df.groupBy(*keys, start).agg(F.max(end).alias("_reach"))
    before = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.max("_reach").over(before)
    runs = reach.withColumn("_new", prev.isNull() | (F.col(start) > prev)).withColumn(
        out, F.max(F.when(F.col("_new"), F.col(start))).over(upto)
    )
    return df.join(runs.select(*keys, start, out), [*keys, start], "inner")


def _bucket(c: Column, width: int) -> Column:
    return F.floor(F.unix_date(c) / F.lit(width)).cast("long")


def buckets(start: str, end: str, width: int = DAY_BUCKET) -> Column:
    """The numbers of all buckets of `width` days that a range touches."""
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    return F.sequence(_bucket(lo, width), _bucket(hi, width))


def with_buckets(df: DataFrame, start: str, end: str, width: int = DAY_BUCKET) -> DataFrame:
    """One row per bucket of `width` days that a range touches, in `_bucket`."""
    return df.withColumn("_bucket", F.explode(buckets(start, end, width)))


def overlap_pairs(
    df: DataFrame, keys: Sequence[str], start: str, end: str, cond: Column | None = None,
    width: int = DAY_BUCKET, ordered: bool = False,
) -> DataFrame:
    """Pairs of rows (`a_*`, `b_*` columns) with equal keys and overlapping ranges.

    `cond` adds a residual test written over the `a_*` and `b_*` columns.  With
    `ordered` false each unordered pair appears once with a.seq < b.seq;
    otherwise both orders appear.
    """
    cols = df.columns
    a = with_buckets(df, start, end, width).select(
        *[F.col(c).alias(f"a_{c}") for c in cols], F.col("_bucket").alias("bucket")
    )
    b = with_buckets(df, start, end, width).select(
        *[F.col(c).alias(f"b_{c}") for c in cols], F.col("_bucket").alias("bucket")
    )
    on = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
    test = overlaps(F.col(f"a_{start}"), F.col(f"a_{end}"), F.col(f"b_{start}"), F.col(f"b_{end}"))
    meet = F.greatest(
        F.least(F.col(f"a_{start}"), F.col(f"a_{end}")), F.least(F.col(f"b_{start}"), F.col(f"b_{end}"))
    )
    a_j, b_j = a.alias("a"), b.alias("b")
    joined = a_j.join(b_j, on + [F.col("a.bucket") == F.col("b.bucket")], "inner")
    residual = test & (F.col("a.bucket") == _bucket(meet, width))
    if not ordered:
        residual = residual & (F.col("a_seq") < F.col("b_seq"))
    else:
        residual = residual & (F.col("a_seq") != F.col("b_seq"))
    if cond is not None:
        residual = residual & cond
    return joined.where(residual).drop("bucket")


def band_pairs(df: DataFrame, keys: Sequence[str], point: str, width: int) -> DataFrame:
    """Unordered pairs (a.seq < b.seq) with equal keys and |a.point - b.point| <= width.

    Points fall in buckets of `width`; the right side is copied into the
    neighbouring buckets, so each qualifying pair meets exactly once.
    """
    cols = df.columns
    a = df.select(*[F.col(c).alias(f"a_{c}") for c in cols],
                  F.floor(F.col(point) / width).cast("long").alias("bucket"))
    b = df.select(
        *[F.col(c).alias(f"b_{c}") for c in cols],
        F.explode(F.array(*[F.floor(F.col(point) / width).cast("long") + d for d in (-1, 0, 1)])).alias("bucket"),
    )
    on = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys] + [a["bucket"] == b["bucket"]]
    joined = a.join(b, on, "inner")
    gap = F.abs(F.col(f"a_{point}") - F.col(f"b_{point}"))
    return joined.where((F.col("a_seq") < F.col("b_seq")) & (gap <= width)).drop("bucket")
