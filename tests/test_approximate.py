"""Approximate jobs stay within their stated error of the exact values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from muletrace.plans import features, jobs


def test_counterparty_estimates_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = features.approx_counterparty_counts(spark, base)
    exact_month = jobs.monthly_counterparties(spark, base).select("account_id", "year_month", F.col("monthly_unique_cp").alias("exact"))
    exact_all = features.counterparty_stats(spark, base).select(
        "account_id", F.lit("ALL").alias("year_month"), F.col("unique_counterparty_count").alias("exact")
    )
    j = approx.join(exact_month.unionByName(exact_all), ["account_id", "year_month"], "full").collect()
    assert all(r["approx_unique_cp"] is not None and r["exact"] is not None for r in j)
    ok = [r for r in j if abs(r["approx_unique_cp"] - r["exact"]) <= 0.05 * r["exact"]]
    assert len(ok) >= 0.95 * len(j)
    assert all(r["approx_unique_cp"] == 0 for r in j if r["exact"] == 0)


def test_approximate_medians_are_close_in_rank(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    v = features.valid(spark, base)
    approx = {r["account_id"]: r for r in features.approx_amount_medians(spark, base).collect()}
    amounts = {}
    for r in v.filter(F.col("amount").isNotNull()).select("account_id", "amount").collect():
        amounts.setdefault(r["account_id"], []).append(r["amount"])
    for acct, values in amounts.items():
        values.sort()
        got = approx[acct]["median_transaction_amount"]
        assert got in values
        n = len(values)
        allowed = max(1, int(0.01 * n))
        lo = values.index(got)
        hi = n - 1 - values[::-1].index(got)
        mid_lo, mid_hi = (n - 1) // 2, n // 2
        assert lo <= mid_hi + allowed and hi >= mid_lo - allowed
    gaps = {r["account_id"]: r["median_time_between_txn_sec"] for r in approx.values()}
    exact = {r["account_id"]: r["median_time_between_txn_sec"] for r in features.interarrival_stats(spark, base).collect()}
    assert {a for a, g in gaps.items() if g is None} == {a for a, g in exact.items() if g is None}
