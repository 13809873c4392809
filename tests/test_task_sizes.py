"""A larger ledger is worked on by more tasks, not by larger ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from muletrace.plans import features, jobs


def _ledger(spark, folder) -> str:
    """A made-up ledger of 4,000 rows in 40 accounts, half of its rows in one of them, and its extension."""
    n = F.col("id")
    ids = spark.range(4000).select(F.concat(F.lit("T"), n).alias("transaction_id"), n)
    ids.select(
        "transaction_id",
        F.concat(F.lit("A"), F.when(n % 2 == 0, 0).otherwise(n % 40)).alias("account_id"),
        F.format_string("2024-%02d-03 10:00:00", n % 12 + 1).alias("transaction_timestamp"),
        n.cast("double").alias("amount"), F.lit("C").alias("txn_type"), F.lit("UPI").alias("channel"), F.lit(1).cast("long").alias("mcc_code"),
        F.when(n % 5 != 0, F.concat(F.lit("P"), n % 700)).alias("counterparty_id"), F.lit(1).cast("long").alias("batch_no"),
    ).write.parquet(f"{folder}/bank_txns.parquet")
    text = [F.lit(None).cast("string").alias(c) for c in ("ip_address", "part_transaction_type", "atm_deposit_channel_code", "transaction_sub_type")]
    numbers = [F.lit(1.0).alias(c) for c in ("latitude", "longitude", "balance_after_transaction")]
    ids.select("transaction_id", *numbers, *text).write.parquet(f"{folder}/txn_details.parquet")
    return str(folder)


def test_clean_ledger_gets_more_buckets_for_more_rows(spark, tmp_path):
    out = jobs.ledger_clean_bucketed(spark, _ledger(spark, tmp_path), bucket_rows=200)
    described = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED clean_ledger").collect()}
    assert int(described["Num Buckets"]) == 20
    assert out.count() == 4000 and out.filter(F.col("latitude").isNull()).count() == 0
    homes = out.select("account_id", F.input_file_name().alias("file")).distinct()
    assert homes.count() == out.select("account_id").distinct().count()


def test_counterparty_sketches_are_spread_over_more_tasks_for_more_rows(spark, tmp_path):
    base = _ledger(spark, tmp_path)
    spread = features.approx_counterparty_counts(spark, base, bucket_rows=200)
    assert spread.rdd.getNumPartitions() >= 20
    apart = features.approx_counterparty_counts(spark, base, busy_rows=1000, bucket_rows=200)
    rows = sorted(map(tuple, spread.collect()))
    assert rows == sorted(map(tuple, apart.collect()))
    exact = features.valid(spark, base).groupBy("account_id").agg(F.count_distinct("counterparty_id")).collect()
    found = {account: n for account, month, n in rows if month == "ALL"}
    assert found.keys() == {account for account, _ in exact}
    assert all(abs(found[account] - n) <= 0.1 * n for account, n in exact)
