"""Data-quality and label audits over a folder of bank tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import audit
from muletrace.sources.tables import read_table

ALL_TABLES = (
    "bank_txns",
    "txn_details",
    "bank_accounts",
    "account_schemes",
    "branches",
    "account_holders",
    "holders",
    "holder_profiles",
    "holder_products",
    "mule_labels",
    "scoring_accounts",
    "mule_scores",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_shape_audit(spark: SparkSession, base: str) -> DataFrame:
    return _union([audit.batch_shape(t, read_table(spark, base, t)) for t in ("bank_txns", "txn_details")])


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return _union([audit.null_profile(t, read_table(spark, base, t)) for t in ALL_TABLES])


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return _union([audit.distinct_counts(t, read_table(spark, base, t)) for t in ("bank_txns", "txn_details")])


def duplicate_key_audit(spark: SparkSession, base: str) -> DataFrame:
    keys = (
        ("bank_txns.transaction_id", "bank_txns", ["transaction_id"]),
        ("txn_details.transaction_id", "txn_details", ["transaction_id"]),
        ("bank_accounts.account_id", "bank_accounts", ["account_id"]),
        ("account_holders.customer_id+account_id", "account_holders", ["customer_id", "account_id"]),
        ("account_holders.account_id", "account_holders", ["account_id"]),
        ("holders.customer_id", "holders", ["customer_id"]),
        ("mule_labels.account_id", "mule_labels", ["account_id"]),
        ("scoring_accounts.account_id", "scoring_accounts", ["account_id"]),
        ("mule_scores.account_id", "mule_scores", ["account_id"]),
    )
    return _union([audit.key_audit(name, read_table(spark, base, t, cols), cols) for name, t, cols in keys])


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return audit.value_counts(read_table(spark, base, "bank_txns", ["channel", "txn_type"]))


def join_coverage(spark: SparkSession, base: str) -> DataFrame:
    def t(name: str, cols: list[str]) -> DataFrame:
        return read_table(spark, base, name, cols)

    joins = (
        ("txns_details", t("bank_txns", ["transaction_id"]), t("txn_details", ["transaction_id"]), ["transaction_id"]),
        ("accounts_branches", t("bank_accounts", ["branch_code"]), t("branches", ["branch_code"]), ["branch_code"]),
        ("accounts_schemes", t("bank_accounts", ["account_id"]), t("account_schemes", ["account_id"]), ["account_id"]),
        ("accounts_holders", t("bank_accounts", ["account_id"]), t("account_holders", ["account_id"]), ["account_id"]),
        ("holders_profiles", t("holders", ["customer_id"]), t("holder_profiles", ["customer_id"]), ["customer_id"]),
        ("holders_products", t("holders", ["customer_id"]), t("holder_products", ["customer_id"]), ["customer_id"]),
        ("txns_accounts", t("bank_txns", ["account_id"]), t("bank_accounts", ["account_id"]), ["account_id"]),
    )
    return _union([audit.join_coverage(name, left, right, on) for name, left, right, on in joins])


def train_test_overlap(spark: SparkSession, base: str) -> DataFrame:
    return audit.train_test_overlap(
        read_table(spark, base, "mule_labels"),
        read_table(spark, base, "scoring_accounts"),
        read_table(spark, base, "bank_accounts", ["account_id"]),
    )


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return audit.column_profile(read_table(spark, base, "bank_accounts"))


def mixed_type_audit(spark: SparkSession, base: str) -> DataFrame:
    frames = [
        audit.mixed_type_columns(t, read_table(spark, base, t))
        for t in ("bank_accounts", "branches", "holders", "holder_profiles")
    ]
    return _union([f for f in frames if f is not None])


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    return audit.label_balance(
        read_table(spark, base, "mule_labels"), read_table(spark, base, "bank_accounts", ["account_id", "product_family"])
    )


def branch_mule_rates(spark: SparkSession, base: str) -> DataFrame:
    return audit.branch_mule_rates(
        read_table(spark, base, "mule_labels"),
        read_table(spark, base, "bank_accounts", ["account_id", "branch_code"]),
        read_table(spark, base, "branches", ["branch_code", "branch_state", "branch_type"]),
    )


def sample_rows(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return audit.sample_rows(read_table(spark, base, "bank_txns"), n, seed)


def ledger_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return audit.ledger_quality_report(
        read_table(spark, base, "bank_txns", ["transaction_id", "account_id", "transaction_timestamp"]),
        read_table(spark, base, "txn_details", ["transaction_id"]),
    )


def orphan_details(spark: SparkSession, base: str) -> DataFrame:
    return audit.orphan_details(
        read_table(spark, base, "bank_txns", ["transaction_id"]), read_table(spark, base, "txn_details")
    )


def preview(spark: SparkSession, base: str, n: int = 5, tail: bool = False) -> DataFrame:
    """The first or last ledger rows by transaction id, for a quick look."""
    return audit.preview(read_table(spark, base, "bank_txns"), n, tail)
