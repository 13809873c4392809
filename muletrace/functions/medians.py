"""Exact medians per group with bounded memory per task.

``percentile``/``median`` keep every distinct value of a group in one hash
map on one task: a collection account with a large share of the ledger, or a
product family covering a third of all accounts, would need that whole map
in memory.  ``exact_median`` instead:

1. counts rows per (group, value), so a repeated value is one row from then on;
2. sums those counts per (group, bin), where a value's bin is the value rounded
   to ten significant bits: at most 512 bins for each doubling of the values;
3. finds the bins that hold the middle ranks from running totals over the bins,
   and ranks only the values of those bins.

Rows are grouped and joined by value or bin, never by group alone, so a busy
group is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_bin(x: Column) -> Column:
    """``x`` rounded to ten significant bits; never decreases when ``x`` grows."""
    scaled = x * F.lit(float(2**43 + 1))
    return F.when(F.abs(x) < 1e290, scaled - (scaled - x)).otherwise(x)


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """One row per group of ``keys`` with at least one non-null ``value``: the exact median as ``out``.

    A null key value is a group of its own.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter("_v IS NOT NULL AND NOT isnan(_v)")
    counts = rows.groupBy(*keys, "_v").agg(F.count("*").alias("_n")).withColumn("_bin", value_bin(F.col("_v")))
    group = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_held"))
        .withColumn("_before", F.sum("_held").over(group.orderBy("_bin")) - F.col("_held"))
        .withColumn("_all", F.sum("_held").over(group))
        # 0-based ranks of the middle rows; both are the same for an odd count.
        .withColumns({"_low": F.expr("(_all - 1) div 2"), "_high": F.expr("_all div 2")})
        .filter("_before <= _high AND _before + _held > _low")
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bin").alias("_middle"), "_before", "_low", "_high")
    )
    same = F.col("_bin") == F.col("_middle")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bin").orderBy("_v"))
    ranked = counts.join(bins, same).withColumn("_upto", upto)
    at = lambda rank: F.sum(F.when((F.col(rank) < F.col("_upto")) & (F.col(rank) >= F.col("_upto") - F.col("_n")), F.col("_v")))
    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias(out))


def median_in_task(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """As ``exact_median``, but one task puts all values of a group in order.

    Much cheaper where groups are small, or large ones are known to be absent.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter("_v IS NOT NULL AND NOT isnan(_v)")
    group = Window.partitionBy(*keys)
    ranked = rows.select(*keys, "_v", F.row_number().over(group.orderBy("_v")).alias("_rank"), F.count("*").over(group).alias("_n"))
    # The middle row of an odd count, the two middle rows of an even one.
    return ranked.filter("_rank * 2 BETWEEN _n AND _n + 2").groupBy(*keys).agg(F.avg("_v").alias(out))


def exact_median_all(df: DataFrame, value: str, out: str) -> DataFrame:
    """The exact median over all rows as a one-row DataFrame (null when there is no value)."""
    med = exact_median(df.withColumn("_all_rows", F.lit(0)), ["_all_rows"], value, out)
    return df.sparkSession.range(1).select(F.lit(0).alias("_all_rows")).join(med, "_all_rows", "left").select(out)
