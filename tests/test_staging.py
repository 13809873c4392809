"""A stored result is read again only while its inputs are the same."""

from __future__ import annotations

import pytest

from muletrace.plans import modeling
from muletrace.sources import sinks


def test_results_follow_their_inputs(spark, tmp_path):
    one, many = str(tmp_path / "a table"), str(tmp_path / "batches")
    spark.range(3).coalesce(1).write.parquet(one)
    spark.range(5).repartition(3).write.parquet(many)
    built = []

    def total():
        inputs = [spark.read.parquet(p) for p in (one, many)]

        def build():
            built.append(1)
            return inputs[0].union(inputs[1]).groupBy().sum("id")

        return sinks.stage_for(inputs, "total", build).first()[0]

    assert (total(), total(), len(built)) == (13, 13, 1)
    spark.range(10, 11).write.mode("append").parquet(many)
    assert (total(), total(), len(built)) == (23, 23, 2)
    spark.range(1, 4).coalesce(1).write.mode("overwrite").parquet(one)
    assert (total(), len(built)) == (26, 3)

    def fail():
        raise OSError("lost")

    spark.range(7).write.mode("append").parquet(one)
    with pytest.raises(OSError):
        sinks.stage_for([spark.read.parquet(one)], "total", fail)
    assert sinks.stage_for([spark.read.parquet(one)], "total", lambda: spark.range(1)).count() == 1


def test_a_larger_table_gets_more_buckets(spark, tmp_path):
    rows = spark.range(1000).selectExpr("cast(id as string) account_id")
    stored = sinks.stored_by(rows, "account_id", f"{tmp_path}/rows", least_buckets=20)
    assert stored.count() == 1000 and len(stored.inputFiles()) == 20


def test_training_and_scoring_share_one_model_table(spark, data_dir, monkeypatch):
    built = []
    monkeypatch.setattr(modeling, "master_table", lambda spark, base: spark.range(3))
    monkeypatch.setattr(modeling.preparation, "recipe_a", lambda master: built.append(1) or master)
    monkeypatch.setattr(modeling, "stage_for", lambda inputs, name, build: sinks.stage_for(inputs, f"shared_{name}", build))
    assert [modeling.model_table_recipe_a(spark, f"{data_dir}/sf0.001").count() for _ in range(2)] == [3, 3]
    assert built == [1]
