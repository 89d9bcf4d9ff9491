"""Medians per group.

``weighted_lower_median`` works on a value distribution ``(group, value,
weight)``: reports build it from per-key counts so that a key repeated m and n
times in two feeds adds weight m*n without producing m*n rows.

The exact selection runs in two levels so that no task has to hold a whole
group.  Values are first placed in ordered buckets (number of digits and first
three digits, at most about 17,000 per group); a running sum over bucket
totals finds the bucket that holds the median and how much weight lies below
it.  Only that bucket's distinct values are then ranked.  Both levels read the summed values from a
checkpoint, so whatever they come from is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import shared_root


def value_bucket(v: Column) -> Column:
    """An order-preserving bucket of a whole number: digit count and first three digits.

    ``a < b`` implies ``bucket(a) <= bucket(b)``; NULL gives NULL.
    """
    text = v.cast("decimal(20,0)").cast("string")
    digits = F.regexp_replace(text, "-", "")
    magnitude = (F.length(digits) * F.lit(1000)
                 + F.rpad(F.substring(digits, 1, 3), 3, "0").cast("int"))
    return F.when(text.startswith("-"), -magnitude).otherwise(magnitude)


def _renamed(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in df.columns])


def _same_keys(keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
    return cond


def weighted_lower_median(dist: DataFrame, keys: Sequence[str], value: str, weight: str,
                          name: str) -> DataFrame:
    """Exact lower median per group of a weighted distribution.

    With the group's n non-NULL values sorted ascending (each repeated by its
    weight), the result is the value at 1-based position ceil(n/2); NULL when
    n is 0.  Groups whose values are all NULL still get a row.
    """
    keys = list(keys)
    v = F.col(value)
    shared_root(dist.sparkSession)  # a checkpoint needs the shared folder
    values = (dist.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
                  .withColumn("_b", value_bucket(v)).checkpoint())
    buckets = values.groupBy(*keys, "_b").agg(
        F.sum(F.when(v.isNotNull(), F.col("_w")).otherwise(F.lit(0))).alias("_bw"))
    by_group = Window.partitionBy(*keys)
    upto = by_group.orderBy(F.col("_b").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    target = F.ceil(F.col("_n") / F.lit(2))
    ranked = (buckets.withColumn("_n", F.sum("_bw").over(by_group))
                     .withColumn("_cum", F.sum("_bw").over(upto)))
    hit = F.col("_b").isNotNull() & (F.col("_cum") >= target) & ((F.col("_cum") - F.col("_bw")) < target)
    chosen = ranked.groupBy(*keys).agg(
        F.max(F.when(hit, F.col("_b"))).alias("_tb"),
        F.max(F.when(hit, F.col("_cum") - F.col("_bw"))).alias("_below"),
        F.max("_n").alias("_n"))

    # Rank only the chosen bucket's values; the small side's keys are renamed so
    # the NULL-safe join on the group keys is unambiguous.
    targets = _renamed(chosen.where(F.col("_tb").isNotNull()), keys, "_t_")
    inside = (values.join(targets, _same_keys(keys, "_t_") & (F.col("_b") == F.col("_tb")))
                    .select(*keys, value, "_w", "_below", "_n"))
    in_bucket = Window.partitionBy(*keys).orderBy(v.asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    picked = (inside.withColumn("_cum", F.col("_below") + F.sum("_w").over(in_bucket))
                    .where((F.col("_cum") >= target) & ((F.col("_cum") - F.col("_w")) < target))
                    .select(*keys, v.alias(name)))
    found = _renamed(picked, keys, "_p_")
    return (chosen.join(found, _same_keys(keys, "_p_"), "left")
                  .select(*keys, name))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str,
                 exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Median per group of unweighted rows.

    ``exact=False`` uses ``percentile_approx`` (bounded memory, rank error at most
    n/accuracy, always an input value); ``exact=True`` the lower median
    ``percentile_disc(0.5)``.
    """
    if exact:
        agg = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    else:
        agg = F.percentile_approx(F.col(value), 0.5, accuracy)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))
