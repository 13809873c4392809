"""Dormant accounts, the contrast of mules with others, previews, and deliveries whose columns changed."""

from __future__ import annotations

import random
from statistics import mean

import pytest

from muletrace.operators import audit, dormancy
from muletrace.sources import tables


def test_longest_idle_stretch_and_its_burst(spark):
    # Made-up months: (account, month, transactions).
    months = [
        ("A", "2021-01", 2), ("A", "2021-05", 9), ("A", "2021-06", 3), ("A", "2021-08", 1),
        ("B", "2020-11", 4), ("B", "2020-12", 2), ("B", "2021-03", 5), ("B", "2021-06", 6),
        ("C", "2020-12", 1), ("C", "2021-01", 1),
    ]
    timeline = spark.createDataFrame(
        [(a, m, n, n * 10.0) for a, m, n in months], "account_id string, year_month string, monthly_txn_count long, monthly_total_amount double"
    )
    labels = spark.createDataFrame([("B", 1)], "account_id string, is_mule int")
    got = [tuple(r) for r in dormancy.dormant_activation(timeline, labels).orderBy("account_id").collect()]
    assert got == [
        ("A", 3, "2021-01", "2021-05", 2, 12, 120.0, 2.0, 3.0, None),
        ("B", 2, "2021-03", "2021-06", 1, 6, 60.0, 11 / 3, 6 / (11 / 3), 1),
    ]


@pytest.mark.parametrize("tail", [False, True])
def test_preview_shows_the_ends_in_order(spark, tail):
    rows = spark.createDataFrame([(f"T{i:03}", i) for i in range(100)], "transaction_id string, n int").repartition(9)
    ends = range(97, 100) if tail else range(3)
    assert [r["n"] for r in audit.preview(rows, 3, tail).collect()] == list(ends)
    assert audit.preview(rows, 1000, tail).count() == 100


NEW = "transaction_id string, mcc_code int, counterparty_id string, note string"


@pytest.mark.parametrize("first", [1, 2])
def test_evolving_delivery_keeps_its_schema(spark, tmp_path, first):
    """Older files lack a column, order columns differently and hold smaller numbers; either kind may come first."""
    home = str(tmp_path / "delivery")
    with pytest.raises(tables.MissingInputError):
        tables.read_evolving(spark, home)
    (tmp_path / "delivery").mkdir()
    with pytest.raises(tables.MissingInputError):
        tables.read_evolving(spark, home)
    spark.createDataFrame([(2.5, "old")], "amount double, transaction_id string").write.parquet(f"{home}/batch_no={first}")
    spark.createDataFrame([("new", 7, "CP", "late column")], NEW).write.parquet(f"{home}/batch_no={3 - first}")
    rows = tables.read_evolving(spark, home)
    types = [f"{name} {kind}" for name, kind in rows.dtypes]
    assert ", ".join(types) == tables.LEDGER_SCHEMA
    got = {r["transaction_id"]: (r["amount"], r["mcc_code"], r["counterparty_id"], r["batch_no"]) for r in rows.collect()}
    assert got == {"old": (2.5, None, None, first), "new": (None, 7, "CP", 3 - first)}

    wide = tables.read_evolving(spark, home, others=True)
    assert wide.columns == [*rows.columns, "note"] and wide.filter("note = 'late column'").count() == 1
    spark.createDataFrame([("later",)], "transaction_id string").write.parquet(f"{home}/batch_no=3")
    assert tables.read_evolving(spark, home).filter("batch_no = 3").count() == 1
