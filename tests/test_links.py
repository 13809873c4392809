"""Account groups and counterparty exposure on small tables and against plain counts."""

from __future__ import annotations

from collections import defaultdict

from muletrace.operators.components import connected_components
from muletrace.plans import jobs, links


def test_chained_customers_make_one_group(spark, tmp_path):
    # Made-up accounts: A1 to A3 are chained through C1 and C2; A4 stands alone.
    tables = {
        "account_holders": ([("C1", "A1"), ("C1", "A2"), ("C2", "A2"), ("C2", "A3"), ("C2", "A3")], "customer_id string, account_id string"),
        "bank_accounts": ([(a,) for a in ("A1", "A2", "A3", "A4")], "account_id string"),
        "mule_labels": ([("A3", 1), ("A1", 0)], "account_id string, is_mule int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(map(tuple, links.linked_account_groups(spark, str(tmp_path)).collect())) == [
        ("A1", "A1", 3, 2, 1, True), ("A2", "A1", 3, 2, 1, True), ("A3", "A1", 3, 2, 1, False), ("A4", "A4", 1, 0, 0, False),
    ]


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 560)] + [(700, 700), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub, "src long, dst long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 560), 500)}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_counterparty_exposure_counts_every_clean_row(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = jobs.clean(spark, base).filter("counterparty_id is not null").select("counterparty_id", "account_id", "is_credit").collect()
    mules = {r.account_id for r in spark.read.parquet(f"{base}/mule_labels.parquet").filter("is_mule = 1").collect()}
    count, accounts, credited = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in rows:
        count[r.counterparty_id] += 1
        accounts[r.counterparty_id].add(r.account_id)
        if r.is_credit:
            credited[r.counterparty_id].add(r.account_id)
    found = links.counterparty_exposure(spark, base).collect()
    assert len(found) == len(count)
    for r in found:
        own = accounts[r.counterparty_id]
        assert (r.transactions, r.accounts, r.mule_accounts) == (count[r.counterparty_id], len(own), len(own & mules))
        assert r.credited_accounts == len(credited[r.counterparty_id])


def test_scores_with_untidy_headers(spark, tmp_path):
    spark.createDataFrame([("A1", 0.5)], "` Account_ID` string, ` IS_MULE ` double").write.parquet(f"{tmp_path}/mule_scores.parquet")
    assert [tuple(r) for r in jobs.read_predictions(spark, str(tmp_path)).collect()] == [("A1", 0.5)]
