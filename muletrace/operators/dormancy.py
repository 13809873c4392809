"""Accounts that went quiet for months and came back with a burst of activity.

Everything is computed from the monthly timeline, where an idle month has no
row, so a task holds at most one row per calendar month of an account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCT = "account_id"


def active_runs(timeline: DataFrame) -> DataFrame:
    """Unbroken runs of active months per account, with the idle months before each.

    ``timeline`` has ``account_id``, ``year_month``, ``monthly_txn_count`` and
    ``monthly_total_amount``.  Returns a row per run: ``first_month``, ``last_month``,
    ``months``, ``txns``, ``amount``, ``idle_before`` (null for the first run),
    ``previous_month`` (the last active month before it), and ``months_before`` and ``txns_before``
    over all earlier runs.
    """
    number = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    by_month = Window.partitionBy(ACCT).orderBy("year_month")
    # Months in a row have the same distance to their rank.
    rows = timeline.withColumn("_month", number).withColumn("_run", F.col("_month") - F.row_number().over(by_month))
    runs = rows.groupBy(ACCT, "_run").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count("*").alias("months"),
        F.sum("monthly_txn_count").alias("txns"),
        F.sum("monthly_total_amount").alias("amount"),
    )
    by_run = Window.partitionBy(ACCT).orderBy("_run")
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumns(
        {
            "idle_before": (F.col("_run") - F.lag("_run").over(by_run)).cast("long"),
            "previous_month": F.lag("last_month").over(by_run),
            "months_before": F.sum("months").over(earlier),
            "txns_before": F.sum("txns").over(earlier),
        }
    ).drop("_run")


def dormant_activation(timeline: DataFrame, labels: DataFrame) -> DataFrame:
    """The longest idle stretch of every account that has one (the latest on ties), and the burst that ended it.

    ``burst_ratio`` compares transactions per month of the burst with those of all active months before it.
    """
    woken = active_runs(timeline).filter(F.col("idle_before").isNotNull())
    run = F.struct(*[c for c in woken.columns if c != ACCT])
    best = woken.groupBy(ACCT).agg(F.max_by(run, F.struct("idle_before", "first_month")).alias("r"))
    prior = F.col("r.txns_before") / F.col("r.months_before")
    return best.join(labels.select(ACCT, F.col("is_mule").cast("int").alias("is_mule")), ACCT, "left").select(
        ACCT,
        F.col("r.idle_before").alias("dormant_months"),
        F.col("r.previous_month").alias("last_active_month"),
        F.col("r.first_month").alias("reactivated_month"),
        F.col("r.months").alias("burst_months"),
        F.col("r.txns").alias("burst_txns"),
        F.col("r.amount").alias("burst_amount"),
        prior.alias("prior_txns_per_month"),
        (F.col("r.txns") / F.col("r.months") / prior).alias("burst_ratio"),
        "is_mule",
    )
