"""Rows stored by account and month give the timeline of a new batch without being shuffled again."""

from __future__ import annotations

from pyspark.sql import functions as F

from muletrace.operators import ledger, timeline
from muletrace.plans import incremental


def _delivered(spark, folder):
    """A made-up ledger of 1,200 rows in 30 accounts and three batches, the last of them for five accounts only, and its extension."""
    n = F.col("id")
    last = n >= 1150
    spark.range(1200).select(
        F.concat(F.lit("T"), n).alias("transaction_id"),
        F.concat(F.lit("A"), F.when(last, n % 5).otherwise(n % 30)).alias("account_id"),
        F.format_string("2024-%02d-%02d %02d:%02d:00", n % 7 + 1, n % 3 + 1, n % 2, n % 60).alias("transaction_timestamp"),
        (n % 90).cast("double").alias("amount"), F.when(n % 4 == 0, "D").otherwise("C").alias("txn_type"),
        F.lit("UPI").alias("channel"), F.lit(1).cast("long").alias("mcc_code"),
        F.when(n % 5 != 0, F.concat(F.lit("P"), n % 70)).alias("counterparty_id"),
        F.when(last, 3).otherwise(n % 2 + 1).cast("long").alias("batch_no"),
    ).write.parquet(f"{folder}/bank_txns")
    text = [F.lit("x").alias(c) for c in ("part_transaction_type", "atm_deposit_channel_code", "transaction_sub_type")]
    spark.range(0, 1200, 2).select(
        F.concat(F.lit("T"), n).alias("transaction_id"), F.lit(1.5).alias("latitude"), (n % 3).cast("double").alias("longitude"),
        F.concat(F.lit("10.0.0."), n % 9).alias("ip_address"), (n % 800).cast("double").alias("balance_after_transaction"), *text,
    ).write.parquet(f"{folder}/txn_details")
    return spark.read.parquet(f"{folder}/bank_txns"), spark.read.parquet(f"{folder}/txn_details")


def test_a_new_batch_does_not_shuffle_stored_rows(spark, tmp_path):
    tx, details = _delivered(spark, tmp_path)
    history = incremental.ledger_by_month(tx, details)
    new = ledger.clean_ledger(tx.filter("batch_no = 3"), None)
    fresh = incremental.recompute_touched(history, new)

    plan = fresh._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Only finished months go to their account, and the accounts of the batch to each other.
    assert shuffles and not any(key in line for line in shuffles for key in ("year_month", "_slot", "transaction_id"))

    first = {r["account_id"]: r["m"] for r in new.groupBy("account_id").agg(F.min("year_month").alias("m")).collect()}
    every = timeline.monthly_timeline(ledger.clean_ledger(tx, details)).collect()
    rounded = lambda row: tuple(round(v, 6) if isinstance(v, float) else v for v in row)
    expected = sorted(rounded(r) for r in every if r["account_id"] in first and r["year_month"] >= first[r["account_id"]])
    assert len(first) == 5 and sorted(map(rounded, fresh.select(*timeline.TIMELINE_COLUMNS).collect())) == expected
