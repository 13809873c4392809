"""Laws of jobs whose result is not fully fixed: splits, samples, running totals, metric examples."""

from __future__ import annotations

import math
import os
from muletrace.plans import audits


def test_sample_rows_is_exact_and_reproducible(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    tx = spark.read.parquet(f"{base}/bank_txns.parquet")
    a = audits.sample_rows(spark, base, n=500, seed=7).collect()
    b = audits.sample_rows(spark, base, n=500, seed=7).collect()
    assert len(a) == 500 and sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    from muletrace.operators import audit

    c = audit.sample_rows(tx.repartition(7), 500, 7).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, c), key=str)
    counts = {}
    for r in tx.collect():
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for r in a:
        assert tuple(r) in counts
    assert len(audits.sample_rows(spark, os.path.join(data_dir, "sf0.001"), n=10**7).collect()) == spark.read.parquet(
        f"{data_dir}/sf0.001/bank_txns.parquet"
    ).count()


def test_read_predictions_requires_columns(spark, tmp_path):
    import pytest

    from muletrace.sources.tables import MissingColumnError, read_predictions

    # Made-up predictions files with messy headers and scores.
    path = str(tmp_path / "p.csv")
    with open(path, "w") as fh:
        fh.write(" Account_ID ,score\nA1,0.4\n")
    with pytest.raises(MissingColumnError):
        read_predictions(spark, path)
    with open(path, "w") as fh:
        fh.write(" Account_ID , IS_MULE \nA1,0.4\nA2,abc\nA3,NaN\n")
    rows = {r["account_id"]: r["is_mule"] for r in read_predictions(spark, path).collect()}
    assert rows == {"A1": 0.4, "A2": None, "A3": None}


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    from muletrace.functions.medians import exact_median, exact_median_all

    rnd = random.Random(3)
    # Made-up groups: one hot group with most rows, a null key, ties, and tiny groups.
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(40000)]
    rows += [(None, float(v)) for v in (5, 1, 3, 3)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0), ("nulls", None)]
    # One value holds most rows of its group; values of both signs lie close together or far apart.
    rows += [("fee", 0.0)] * 3000 + [("fee", rnd.uniform(-1, 1)) for _ in range(2000)]
    rows += [("wide", rnd.choice((-1, 1)) * 10 ** rnd.uniform(-9, 300)) for _ in range(1001)]
    rows += [("near", 1000 + i * 1e-7) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "x", "m").collect()}
    groups = {}
    for k, x in rows:
        if x is not None:
            groups.setdefault(k, []).append(x)
    assert got == {k: statistics.median(v) for k, v in groups.items()}
    everything = [x for _, x in rows if x is not None]
    assert exact_median_all(df, "x", "m").first()["m"] == statistics.median(everything)
    assert exact_median_all(df.filter("x is null"), "x", "m").first()["m"] is None
