"""Lifetime features read the ledger no more often than they must."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from muletrace.functions.medians import exact_median, median_in_task
from muletrace.operators import lifetime


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_burst_peaks_read_the_ledger_once(spark, tmp_path):
    # Made-up rows: three within ten minutes, one later that hour, one later that day and one on the Sunday after.
    times = ["2024-01-03 10:01:00", "2024-01-03 10:02:00", "2024-01-03 10:09:59", "2024-01-03 10:10:00", "2024-01-03 23:00:00", "2024-01-07 09:00:00"]
    rows = spark.createDataFrame([("A1", t) for t in times], "account_id string, ts string")
    rows.select("account_id", F.col("ts").cast("timestamp_ntz").alias("ts")).write.parquet(f"{tmp_path}/ledger")
    peaks = lifetime.burst_peaks(spark.read.parquet(f"{tmp_path}/ledger"))
    assert peaks.first().asDict() == {"account_id": "A1", "max_txn_10min": 3, "max_txn_1hr": 4, "max_txn_1day": 5, "max_txn_1week": 6}
    assert _plan(peaks).count("FileScan") == 1


def test_median_in_task_equals_the_spread_one(spark):
    rnd = random.Random(3)
    rows = [(f"A{i % 7}", rnd.choice([None, float("nan"), 0.0, -2.5, rnd.random()])) for i in range(200)] + [(None, 1.0), (None, 4.0), ("B", None)]
    table = spark.createDataFrame(rows, "account_id string, x double")
    found = [{r["account_id"]: r["m"] for r in f(table, ["account_id"], "x", "m").collect()} for f in (exact_median, median_in_task)]
    assert found[0] == found[1] and found[1][None] == 2.5 and "B" not in found[1]
