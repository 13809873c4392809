"""Account and customer dimensions, account age, and the master table.

Dimension tables are small next to the ledger (one row per account or
customer), so their joins are ordinary equi-joins that Spark may broadcast
when its size estimate allows; nothing here is broadcast by hand except the
branch table, whose size does not grow with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCT = "account_id"
CUST = "customer_id"


def account_dimension(accounts: DataFrame, branches: DataFrame, schemes: DataFrame) -> DataFrame:
    """Every account with its branch attributes and scheme code (null when absent)."""
    branch_cols = [c for c in branches.columns if c != "branch_code"]
    b = branches.select("branch_code", *branch_cols)
    s = schemes.select(ACCT, "scheme_code")
    return (
        accounts.join(b, "branch_code", "left")
        .join(s, ACCT, "left")
        .select(*accounts.columns, *branch_cols, "scheme_code")
    )


def customer_dimension(holders: DataFrame, profiles: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer with demographics and product balances (null when absent)."""
    prof_cols = [c for c in profiles.columns if c != CUST]
    prod_cols = [c for c in products.columns if c != CUST]
    return (
        holders.join(profiles, CUST, "left")
        .join(products, CUST, "left")
        .select(*holders.columns, *prof_cols, *prod_cols)
    )


def account_age(accounts: DataFrame, valid_ledger: DataFrame) -> DataFrame:
    """Last transaction date and days from opening to it (negative when opened later)."""
    last = valid_ledger.groupBy(ACCT).agg(F.max(F.to_date("ts")).alias("last_transaction_date"))
    return accounts.select(ACCT, "account_opening_date").join(last, ACCT, "left").select(
        ACCT,
        "account_opening_date",
        "last_transaction_date",
        F.datediff("last_transaction_date", "account_opening_date").alias("days_since_account_open"),
    )


def customer_link_flags(links: DataFrame) -> DataFrame:
    """``multi_customer``: the account has several distinct customers; ``duplicate_customer_flag``:
    the customer occurs on several bridge rows.

    Counted with two small groupings joined back, rather than windows, so a
    customer or account with very many rows does not become one window task.
    """
    per_account = links.groupBy(ACCT).agg(F.count_distinct(CUST).alias("_customers"))
    per_customer = links.groupBy(CUST).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        links.join(per_account, ACCT, "left")
        .join(per_customer, CUST, "left")
        .select(
            CUST,
            ACCT,
            (F.col("_customers") > 1).cast("int").alias("multi_customer"),
            (F.col("_rows") > 1).cast("int").alias("duplicate_customer_flag"),
        )
    )


def first_customer(links: DataFrame) -> DataFrame:
    """The smallest customer id linked to each account."""
    return links.groupBy(ACCT).agg(F.min(CUST).alias(CUST))


def lookup_via_bridge(df: DataFrame, links: DataFrame, customers: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Carry a customer attribute to accounts through the account's first customer."""
    first = first_customer(links).join(customers.select(CUST, column), CUST, "left").select(
        ACCT, F.col(column).alias(alias or column)
    )
    return df.join(first, ACCT, "left")


def relationship_tenure(accounts: DataFrame, links: DataFrame, holders: DataFrame) -> DataFrame:
    """Days from the customer's relationship start to the account opening, per bridge row."""
    rows = links.join(accounts.select(ACCT, "account_opening_date"), ACCT, "inner")
    rows = rows.join(holders.select(CUST, "relationship_start_date"), CUST, "left")
    return rows.select(
        ACCT,
        CUST,
        F.coalesce(F.datediff("account_opening_date", "relationship_start_date"), F.lit(0)).alias("active_tenure_days"),
    )


def customer_counts(links: DataFrame) -> DataFrame:
    return links.groupBy(ACCT).agg(F.count_distinct(CUST).alias("customers"))


def master_table(
    account_dim: DataFrame,
    customer_dim: DataFrame,
    links: DataFrame,
    features: DataFrame,
    age: DataFrame,
) -> DataFrame:
    """Account, first-customer, lifetime and age columns side by side, one row per account.

    Accounts without transactions keep null feature columns.  The ledger's
    mean balance is renamed ``txn_avg_balance`` so it does not clash with the
    account's ``avg_balance``.
    """
    feats = features.withColumnRenamed("avg_balance", "txn_avg_balance")
    feats = feats.withColumnsRenamed({c: f"txn_{c}" for c in ("min_balance", "max_balance")})
    first = first_customer(links)
    cust_cols = [c for c in customer_dim.columns if c != CUST]
    cust = first.join(customer_dim, CUST, "left").select(ACCT, CUST, *cust_cols)
    return (
        account_dim.join(cust, ACCT, "left")
        .join(customer_counts(links), ACCT, "left")
        .join(feats, ACCT, "left")
        .join(age.select(ACCT, "last_transaction_date", "days_since_account_open"), ACCT, "left")
        .withColumn("customers", F.coalesce("customers", F.lit(0)))
    )


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``is_mule`` from the labels; -1 when the account is unlabelled."""
    return df.join(labels.select(ACCT, "is_mule"), ACCT, "left").withColumn(
        "is_mule", F.coalesce(F.col("is_mule").cast("int"), F.lit(-1))
    )
