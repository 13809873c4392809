"""Resumed and incremental timeline builds equal a plain build over the same rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from muletrace.operators import timeline
from muletrace.plans import incremental, jobs
from muletrace.sources import pointers, sinks


def _rows(df):
    """Rows with doubles rounded, since sums may add in a different order."""

    def norm(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.select(*timeline.TIMELINE_COLUMNS).collect())


def test_resume_after_stop_equals_plain_build(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    clean = incremental.clean_ledger(spark, base)
    home = str(tmp_path / "resume")
    with pytest.raises(RuntimeError):
        incremental.build_timeline_groups(spark, clean, home, groups=4, stop_after=2)
    def marker(g):
        found = glob.glob(os.path.join(home, "parts-g4", f"group-{g}", "attempt-*", "_SUCCESS"))
        return found[0] if found else None

    done = [g for g in range(4) if marker(g)]
    assert len(done) == 2
    assert pointers.current(spark, home) is None
    stamps = {g: (marker(g), os.path.getmtime(marker(g))) for g in done}
    published = incremental.build_timeline_groups(spark, clean, home, groups=4)
    for g in done:
        assert (marker(g), os.path.getmtime(marker(g))) == stamps[g]
    expected = _rows(timeline.monthly_timeline(clean))
    assert _rows(spark.read.parquet(published)) == expected
    again = incremental.build_timeline_groups(spark, clean, home, groups=4)
    assert _rows(spark.read.parquet(again)) == expected


def test_batch_upsert_equals_timeline_up_to_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    batches = sorted(r[0] for r in spark.read.parquet(f"{base}/bank_txns.parquet").select("batch_no").distinct().collect())
    b = batches[len(batches) // 2]
    merged = incremental.timeline_batch_upsert(spark, base, batch=b)
    expected = timeline.monthly_timeline(incremental.clean_ledger(spark, base, b))
    assert _rows(merged) == _rows(expected)
    # Merging the next batch, then the same batch again, keeps matching.
    nxt = batches[batches.index(b) + 1]
    merged2 = incremental.timeline_batch_upsert(spark, base, batch=nxt)
    expected2 = _rows(timeline.monthly_timeline(incremental.clean_ledger(spark, base, nxt)))
    assert _rows(merged2) == expected2
    assert _rows(incremental.timeline_batch_upsert(spark, base, batch=nxt)) == expected2


def test_resume_job_equals_monthly_timeline(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert _rows(incremental.monthly_timeline_resume(spark, base)) == _rows(jobs.monthly_timeline(spark, base))


def test_skipped_earlier_and_new_deliveries(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    tx = spark.read.parquet(f"{source}/bank_txns.parquet")
    batches = sorted(r[0] for r in tx.select("batch_no").distinct().collect())
    base = f"{tmp_path}/bank"
    spark.read.parquet(f"{source}/txn_details.parquet").write.parquet(f"{base}/txn_details.parquet")
    tx.filter(F.col("batch_no") <= batches[20]).write.parquet(f"{base}/bank_txns.parquet")
    until = lambda b: _rows(timeline.monthly_timeline(incremental.clean_ledger(spark, base, b)))
    for at in (10, 15, 12):
        assert _rows(incremental.timeline_batch_upsert(spark, base, batch=batches[at])) == until(batches[at])
    first = incremental.monthly_timeline_resume(spark, base).count()
    tx.filter(F.col("batch_no") > batches[20]).write.mode("append").parquet(f"{base}/bank_txns.parquet")
    again = incremental.monthly_timeline_resume(spark, base)
    assert again.count() > first and _rows(again) == until(batches[-1])


def test_corrected_and_late_deliveries_are_merged(spark, data_dir, tmp_path):
    """Stored versions give way after a correction with the same number of rows, in either table."""
    source = os.path.join(data_dir, "sf0.001")
    tx, details = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("bank_txns", "txn_details"))
    batches = sorted(r[0] for r in tx.select("batch_no").distinct().collect())
    base = f"{tmp_path}/bank"

    def deliver(ledger, extension):
        ledger.write.mode("overwrite").parquet(f"{base}/bank_txns.parquet")
        extension.write.mode("overwrite").parquet(f"{base}/txn_details.parquet")
        expected = timeline.monthly_timeline(incremental.clean_ledger(spark, base, batches[30]))
        assert _rows(incremental.timeline_batch_upsert(spark, base, batch=batches[30])) == _rows(expected)

    early = details.filter(F.col("batch_no") <= batches[10])
    deliver(tx, early)
    deliver(tx, details)  # extension rows that came later
    deliver(tx.withColumn("amount", F.col("amount") * 2), details)
    deliver(tx, details.withColumn("balance_after_transaction", F.lit(5.0)))


def test_stored_tables_take_a_uri(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    for module in (sinks, incremental):
        monkeypatch.setattr(module, "shared_dir", lambda _: f"file://{tmp_path}/shared")
    base = os.path.join(data_dir, "sf0.001")
    expected = _rows(jobs.monthly_timeline(spark, base))
    assert _rows(incremental.timeline_batch_upsert(spark, base)) == expected
    assert _rows(incremental.monthly_timeline_resume(spark, base)) == expected
    assert os.listdir(tmp_path) == ["shared"]
