"""Jobs that follow accounts through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.operators.components import connected_components
from muletrace.sources.tables import read_table

ACCT = "account_id"


def linked_account_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts that share customers, directly or in chains, and the known mules in each.

    Each account of a customer is linked to the customer's first one, so a customer
    with many accounts gives no more links than accounts.  One row per account.
    """
    held = read_table(spark, base, "account_holders").select(ACCT, "customer_id").dropna().distinct()
    first = held.groupBy("customer_id").agg(F.min(ACCT).alias("first"))
    groups = connected_components(held.join(first, "customer_id").select(F.col(ACCT).alias("src"), F.col("first").alias("dst")))
    accounts = read_table(spark, base, "bank_accounts").select(ACCT).union(held.select(ACCT)).distinct()
    mules = read_table(spark, base, "mule_labels").filter("is_mule = 1").select(ACCT, F.lit(1).alias("mule")).distinct()
    named = (
        accounts.join(groups, F.col(ACCT) == F.col("node"), "left")
        .select(ACCT, F.coalesce("component", ACCT).alias("group_id"))
        .join(mules, ACCT, "left")
        .withColumn("mule", F.coalesce("mule", F.lit(0)))
    )
    sizes = named.groupBy("group_id").agg(F.count("*").alias("group_accounts"), F.sum("mule").alias("group_mules"))
    customers = named.join(held, ACCT).select("group_id", "customer_id").distinct().groupBy("group_id").agg(F.count("*").alias("customers"))
    return named.join(sizes, "group_id").join(customers, "group_id", "left").select(
        ACCT, "group_id", "group_accounts", F.coalesce("customers", F.lit(0)).alias("group_customers"), "group_mules",
        (F.col("group_mules") > F.col("mule")).alias("linked_to_mule"),
    )


def counterparty_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Counterparties ranked by the known mules that they deal with, with their fan-in, fan-out and amounts.

    Rows are first summed per counterparty and account, which bounds what a
    very common counterparty brings to one task.
    """
    from muletrace.plans.jobs import clean_without_extension

    amount = F.abs("amount")
    pairs = clean_without_extension(spark, base).filter("counterparty_id is not null").groupBy("counterparty_id", ACCT).agg(
        F.count("*").alias("transactions"),
        F.max("is_credit").cast("int").alias("credited"),
        F.max("is_debit").cast("int").alias("debited"),
        F.sum(F.when(F.col("is_credit"), amount).otherwise(0.0)).alias("credit_amount"),
        F.sum(F.when(F.col("is_debit"), amount).otherwise(0.0)).alias("debit_amount"),
    )
    labels = read_table(spark, base, "mule_labels").select(ACCT, "is_mule")
    total = pairs.join(labels, ACCT, "left").groupBy("counterparty_id").agg(
        F.sum("transactions").alias("transactions"),
        F.count("*").alias("accounts"),
        F.sum("credited").alias("credited_accounts"),
        F.sum("debited").alias("debited_accounts"),
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("debit_amount").alias("debit_amount"),
        F.count("is_mule").alias("labelled_accounts"),
        F.count_if(F.col("is_mule") == 1).alias("mule_accounts"),
    )
    share = F.when(F.col("labelled_accounts") > 0, F.col("mule_accounts") / F.col("labelled_accounts"))
    return total.withColumn("mule_share", share).orderBy(F.desc("mule_accounts"), F.desc_nulls_last("mule_share"), "counterparty_id")
