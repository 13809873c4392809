"""The transaction ledger: validation, cleaning, enrichment and row flags.

Two views of the same ledger feed the rest of the pipeline:

* the *valid* ledger keeps values exactly as delivered (signed amounts,
  codes as stored) and only drops rows without ids or a parseable time; the
  lifetime account features are computed on it;
* the *clean* ledger also joins the extension table, normalises codes,
  fills missing amounts and adds row flags; the monthly timeline and the
  detection jobs are computed on it.

Repeated deliveries of a transaction stay in both views: every copy counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.config import LedgerRules
from muletrace.functions.columns import geo_cell, parse_timestamp, upper_trim

LEDGER_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "amount",
    "txn_type",
    "channel",
    "mcc_code",
    "counterparty_id",
)
DETAIL_COLUMNS = (
    "transaction_id",
    "latitude",
    "longitude",
    "ip_address",
    "balance_after_transaction",
    "part_transaction_type",
    "atm_deposit_channel_code",
    "transaction_sub_type",
)

CLEAN_COLUMNS = (
    "transaction_id",
    "account_id",
    "ts",
    "year_month",
    "txn_date",
    "amount",
    "txn_type",
    "channel",
    "counterparty_id",
    "ip_address",
    "balance_after",
    "part_txn_type",
    "atm_ch",
    "sub_type",
    "latitude",
    "longitude",
    "geo_cell",
    "is_credit",
    "is_debit",
    "is_night",
    "is_upi",
    "is_cash",
    "is_atm_deposit",
    "is_clt_cash",
    "is_ci",
    "is_round",
    "is_structuring",
)


def with_parsed_ts(tx: DataFrame, source: str = "transaction_timestamp") -> DataFrame:
    """Add ``ts`` (timestamp_ntz, null when the text does not parse strictly)."""
    dtype = tx.schema[source].dataType
    return tx.withColumn("ts", parse_timestamp(source, dtype))


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Rows with both ids and a parseable timestamp; values as stored."""
    return with_parsed_ts(tx).filter(
        F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull() & F.col("ts").isNotNull()
    )


def valid_ledger(tx: DataFrame) -> DataFrame:
    """The valid ledger used for lifetime features: ids, ``ts`` and raw values."""
    keep = [c for c in LEDGER_COLUMNS if c in tx.columns and c != "transaction_timestamp"]
    return valid_transactions(tx).select(*keep, "ts")


def enrich_transactions(tx: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of the ledger to its optional 1:1 extension on ``transaction_id``.

    Both sides are large, so this is a shuffle (sort-merge) join on the key;
    the extension's own ``batch_no`` is dropped so the ledger's wins.
    """
    extra = details.select(*[c for c in DETAIL_COLUMNS if c in details.columns])
    return tx.join(extra, "transaction_id", "left")


def valid_enriched_ledger(tx: DataFrame, details: DataFrame) -> DataFrame:
    """Valid ledger rows with their extension values (null when no extension row)."""
    return enrich_transactions(valid_ledger(tx), details)


def clean_transactions(joined: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Tolerant casts, normalised codes, calendar keys, geo cell and row flags.

    ``joined`` is the valid ledger joined to its extension.  Missing amounts
    become 0.0 with the sign kept; codes are trimmed and upper-cased with
    nulls kept, except the ATM deposit code whose null becomes ''.
    """
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    txn_type = upper_trim("txn_type")
    channel = upper_trim("channel")
    atm = F.coalesce(upper_trim("atm_deposit_channel_code"), F.lit(""))
    part = upper_trim("part_transaction_type")
    sub = upper_trim("transaction_sub_type")
    base = joined.select(
        "transaction_id",
        "account_id",
        "ts",
        F.date_format("ts", "yyyy-MM").alias("year_month"),
        F.to_date("ts").alias("txn_date"),
        amount.alias("amount"),
        txn_type.alias("txn_type"),
        channel.alias("channel"),
        F.col("counterparty_id"),
        F.col("ip_address"),
        F.col("balance_after_transaction").cast("double").alias("balance_after"),
        part.alias("part_txn_type"),
        atm.alias("atm_ch"),
        sub.alias("sub_type"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        *[c for c in ("batch_no",) if c in joined.columns],
    )
    hour = F.hour("ts")
    is_credit = F.coalesce(F.col("txn_type") == "C", F.lit(False))
    flags = {
        "geo_cell": geo_cell("latitude", "longitude"),
        "is_credit": is_credit,
        "is_debit": F.coalesce(F.col("txn_type") == "D", F.lit(False)),
        "is_night": (hour >= rules.night_from) | (hour < rules.night_until),
        "is_upi": F.coalesce(F.col("channel").isin(*rules.upi_channels), F.lit(False)),
        "is_cash": F.coalesce(F.col("channel").isin(*rules.cash_channels), F.lit(False)),
        "is_atm_deposit": F.col("atm_ch").isin(*rules.atm_deposit_codes),
        "is_clt_cash": F.coalesce(F.col("sub_type") == rules.clt_cash_sub_type, F.lit(False)),
        "is_ci": F.coalesce(F.col("part_txn_type") == rules.ci_part_type, F.lit(False)),
        "is_round": (F.col("amount") % F.lit(float(rules.round_divisor))) == 0,
        "is_structuring": is_credit
        & F.col("amount").between(F.lit(rules.structuring_low), F.lit(rules.structuring_high)),
    }
    out = base.withColumns(flags)
    extra = ["batch_no"] if "batch_no" in out.columns else []
    return out.select(*CLEAN_COLUMNS, *extra)


def clean_ledger(
    tx: DataFrame, details: DataFrame | None, rules: LedgerRules = LedgerRules(), keep_batch: bool = False
) -> DataFrame:
    """Valid ledger joined to its extension and cleaned: the timeline's input.

    Without ``details`` nothing is joined and the extension's columns are as for
    rows without an extension; that is enough for measures of the ledger alone.
    """
    cols = [c for c in LEDGER_COLUMNS if c in tx.columns]
    if keep_batch and "batch_no" in tx.columns:
        cols.append("batch_no")
    valid = valid_transactions(tx.select(*cols)).drop("transaction_timestamp")
    if details is None:
        absent = {c: F.lit(None).cast("string") for c in DETAIL_COLUMNS if c != "transaction_id"}
        return clean_transactions(valid.withColumns(absent), rules)
    return clean_transactions(enrich_transactions(valid, details), rules)
