"""Audits, account features, detection and model tables against plain Python statements of their results."""

from __future__ import annotations

import math
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from muletrace.operators import  lifetime
from muletrace.plans import audits, features, jobs, modeling
from muletrace.sources.tables import read_batches


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def table(base):
    return lambda name: pd.read_parquet(f"{base}/{name}.parquet")


def test_null_profile(spark, base, table):
    got = {(r.table_name, r.column_name): (r.null_count, r.row_count, r.null_frac) for r in audits.null_profile(spark, base).collect()}
    assert len({name for name, _ in got}) == 12
    ledger = table("bank_txns")
    for column in ("account_id", "channel", "counterparty_id"):
        nulls = int(ledger[column].isna().sum())
        assert got["bank_txns", column] == (nulls, len(ledger), nulls / len(ledger))


def test_distinct_counts(spark, base, table):
    got = {(r.table_name, r.column_name): r.distinct_count for r in audits.distinct_counts(spark, base).collect()}
    want = {(name, column): values.nunique() for name in ("bank_txns", "txn_details") for column, values in table(name).items()}
    assert got == want


def test_column_profile(spark, base, table):
    accounts = table("bank_accounts")
    rows = audits.column_profile(spark, base).orderBy("position").collect()
    assert [(r.column_name, r.non_null, r.distinct_values) for r in rows] == [(c, v.count(), v.nunique()) for c, v in accounts.items()]
    balance = next(r for r in rows if r.column_name == "avg_balance")
    values = accounts["avg_balance"]
    assert (balance.min_value, balance.max_value) == (values.min(), values.max())
    assert (balance.mean_value, balance.std_value) == pytest.approx((values.mean(), values.std()))


def test_mixed_type_audit(spark, base, table):
    want = {}
    for name in ("bank_accounts", "branches", "holders", "holder_profiles"):
        for column, values in table(name).items():
            texts = [v for v in values if isinstance(v, str)]
            words = [v for v in texts if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v.strip(" "))]
            if words and len(words) < len(texts):
                want[name, column] = (len(texts) - len(words), len(words), "|".join(sorted(set(words))))
    assert {(r.table_name, r.column_name): tuple(r)[2:] for r in audits.mixed_type_audit(spark, base).collect()} == want


def test_class_weights(spark, base, table):
    n = table("mule_labels")["is_mule"].value_counts()
    got = {r.is_mule: (r.rows, r.balanced_weight, r.ratio_weight) for r in modeling.class_weights(spark, base).collect()}
    assert got == {c: (n[c], n.sum() / (2 * n[c]), n[0] / max(n[1], 1) if c else 1.0) for c in n.index}


def test_account_feature_examples(spark):
    def ledger(*times):
        # Made-up rows of one account.
        rows = [("A", f"T{i}", datetime.fromisoformat(t)) for i, t in enumerate(times)]
        return spark.createDataFrame(rows, "account_id string, transaction_id string, ts timestamp_ntz")

    burst = lifetime.burst_peaks(ledger("2024-01-31 10:09", "2024-01-31 10:10", "2024-01-31 10:11")).first()
    assert (burst.max_txn_10min, burst.max_txn_1hr) == (2, 3)
    pace = lifetime.transaction_velocity(ledger("2024-01-31 22:00", *["2024-02-01 01:00"] * 3, "2024-02-03 12:00")).first()
    assert (pace.avg_txn_per_day, pace.avg_txn_per_month) == (1.25, 2.5)
    places = spark.createDataFrame([("A", 0.0, 0.0), ("A", 0.0, 1.0), ("B", None, 3.0)], "account_id string, latitude double, longitude double")
    spread = {r.account_id: r.geo_bbox_km for r in lifetime.geo_spread(places).collect()}
    assert spread["A"] == pytest.approx(111.195, abs=1e-3) and spread["B"] is None


def test_batches_in_keyed_and_plain_folders(spark, tmp_path):
    # Made-up batches; the second has a column that the first lacks.
    for folder in ("keyed/batch_no=202401", "plain/first"):
        spark.range(2).write.parquet(f"{tmp_path}/{folder}")
    for folder in ("keyed/batch_no=202402", "plain/second"):
        spark.range(3).withColumn("more", F.lit("x")).write.parquet(f"{tmp_path}/{folder}")
    keyed = read_batches(spark, f"{tmp_path}/keyed")
    assert {(r.batch_no, r.n, r.m) for r in keyed.groupBy("batch_no").agg(F.count("*").alias("n"), F.count("more").alias("m")).collect()} == {
        (202401, 2, 0), (202402, 3, 3)}
    plain = read_batches(spark, f"{tmp_path}/plain")
    assert plain.columns == ["id", "more"] and plain.count() == 5


def test_master_table_is_stored_until_its_input_changes(spark, base, tmp_path):
    copy = tmp_path / "bank"
    copy.mkdir()
    for name in modeling.MASTER_SOURCES:
        (copy / f"{name}.parquet").write_bytes(open(f"{base}/{name}.parquet", "rb").read())
    first = modeling.master_table(spark, str(copy))
    assert modeling.master_table(spark, str(copy)).inputFiles() == first.inputFiles()
    scoring = pd.read_parquet(copy / "scoring_accounts.parquet")
    pd.concat([scoring, pd.DataFrame({"account_id": ["NEW"]})]).to_parquet(copy / "scoring_accounts.parquet")
    second = modeling.master_table(spark, str(copy))
    assert second.count() == first.count() + 1 and second.filter("account_id = 'NEW'").count() == 1


def test_clean_ledger_keeps_accounts_in_one_sorted_bucket(spark, base):
    out = jobs.ledger_clean_bucketed(spark, base, buckets=4)
    placed = out.select("account_id", "ts", F.input_file_name().alias("file")).toPandas()
    assert len(placed) == jobs.clean(spark, base).count()
    assert placed.groupby("account_id")["file"].nunique().max() == 1
    assert all(rows["ts"].is_monotonic_increasing for _, rows in placed.groupby("account_id"))


def test_basic_windows_and_reports(spark, base, table):
    scores = table("mule_scores").dropna(subset="is_mule")
    basic = jobs.suspicious_windows_basic(spark, base).toPandas()
    assert sorted(basic["is_mule"], reverse=True) == list(basic["is_mule"])
    low = basic[basic["is_mule"] < 0.5]
    assert len(low) == (scores["is_mule"] < 0.5).sum() and low["suspicious_start"].isna().all() and (low["suspicious_months"] == 0).all()

    reasons = jobs.explain_accounts(spark, base).toPandas()
    months = jobs.monthly_timeline(spark, base).toPandas()
    mules = set(scores[scores["is_mule"] >= 0.5]["account_id"])
    want = months[months["account_id"].isin(mules)][["account_id", "year_month", "monthly_passthrough_ratio", "ip_change_count"]]
    assert reasons[want.columns].sort_values(["account_id", "year_month"]).reset_index(drop=True).equals(
        want.sort_values(["account_id", "year_month"]).reset_index(drop=True))

    windows = jobs.suspicious_windows_robust(spark, base).toPandas().dropna(subset="suspicious_start")
    report = modeling.mule_case_report(spark, base).toPandas()
    assert sorted(report["account_id"]) == sorted(set(windows["account_id"]))
    links = table("account_holders").groupby("account_id")["customer_id"].nunique()
    assert list(report["customers"]) == [links.get(a, 0) for a in report["account_id"]]


@pytest.mark.parametrize("busy_rows", [features.BUSY_ROWS, 300])
def test_joined_features_equal_their_blocks(spark, data_dir, busy_rows):
    """The table stored by account, with or without busy accounts, gives what each block gives by itself.

    Reference SQL checks the blocks.
    """
    base = f"{data_dir}/sf0.01"
    joined = features.lifetime_features(spark, base, busy_rows=busy_rows).toPandas().set_index("account_id").sort_index()
    valid = features.valid(spark, base).select("account_id").distinct().count()
    assert joined.shape == (valid, 82) and joined.index.is_unique
    jobs_of_blocks = (
        features.activity_counts, features.most_common_category, features.least_common_category, features.category_at_extreme,
        features.category_diversity, features.amount_stats, features.interarrival_stats, features.burst_peaks, features.rapid_passthrough,
        features.counterparty_stats, features.counterparty_velocity, features.geo_coverage, features.ip_concentration,
        features.ip_velocity, features.atm_deposit_stats,
    )
    for job in jobs_of_blocks:
        alone = job(spark, base).toPandas().set_index("account_id").sort_index()
        both = joined.loc[alone.index, alone.columns]
        pd.testing.assert_frame_equal(both, alone, check_dtype=False, obj=job.__name__)
