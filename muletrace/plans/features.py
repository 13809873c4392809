"""Per-account jobs: lifetime features, dimensions, ages, encodings and imputation.

Each job takes ``(spark, base_dir)``, reads only the tables it needs from
``base_dir`` (the readers select the columns, so Parquet scans are pruned)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.operators import dimensions, encode, impute, lifetime, ledger
from muletrace.sources.sinks import new_work_path, stage, stored_by
from muletrace.sources.tables import read_table

ACCT = "account_id"


# ---------------------------------------------------------------- inputs


def valid(spark: SparkSession, base: str) -> DataFrame:
    """The valid ledger: values as stored, rows with ids and a parseable time."""
    return ledger.valid_ledger(read_table(spark, base, "bank_txns", list(ledger.LEDGER_COLUMNS)))


def valid_enriched(spark: SparkSession, base: str) -> DataFrame:
    """The valid ledger left-joined to its extension on ``transaction_id``."""
    details = read_table(spark, base, "txn_details", list(ledger.DETAIL_COLUMNS))
    return ledger.enrich_transactions(valid(spark, base), details)


def _ledger_job(block):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return block(valid(spark, base))

    job.__doc__ = block.__doc__
    job.__name__ = block.__name__
    return job


def _extension_job(block):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return block(valid_enriched(spark, base))

    job.__doc__ = block.__doc__
    job.__name__ = block.__name__
    return job


activity_counts = _ledger_job(lifetime.activity_counts)
most_common_category = _ledger_job(lifetime.most_common_category)
least_common_category = _ledger_job(lifetime.least_common_category)
category_at_extreme = _ledger_job(lifetime.category_at_extreme)
category_diversity = _ledger_job(lifetime.category_diversity)
amount_stats = _ledger_job(lifetime.amount_stats)
credit_debit_stats = _ledger_job(lifetime.credit_debit_stats)
interarrival_stats = _ledger_job(lifetime.interarrival_stats)
burst_peaks = _ledger_job(lifetime.burst_peaks)
transaction_velocity = _ledger_job(lifetime.transaction_velocity)
day_night_rates = _ledger_job(lifetime.day_night_rates)
rapid_passthrough = _ledger_job(lifetime.rapid_passthrough)
counterparty_stats = _ledger_job(lifetime.counterparty_stats)
counterparty_velocity = _ledger_job(lifetime.counterparty_velocity)
geo_coverage = _extension_job(lifetime.geo_coverage)
geo_spread = _extension_job(lifetime.geo_spread)
ip_concentration = _extension_job(lifetime.ip_concentration)
ip_velocity = _extension_job(lifetime.ip_velocity)
atm_deposit_stats = _extension_job(lifetime.atm_deposit_stats)
balance_stats = _extension_job(lifetime.balance_stats)
subtype_mix = _extension_job(lifetime.subtype_mix)


#: An account with more ledger rows than this is never handled by one task.
BUSY_ROWS = 1_000_000
#: Ledger rows stored together for one task, about.
BUCKET_ROWS = 250_000
#: Ledger rows brought together for one task that keeps sketches; each row may start one of some 3 KB.
SKETCHED_ROWS = 50_000


def lifetime_features(spark: SparkSession, base: str, accounts: DataFrame | None = None, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """All lifetime feature blocks side by side, one row per account with a valid ledger row.

    The ledger, of some accounts or all, is joined to its extension and stored by
    account, so that all blocks and their joins run without another shuffle.  Rows of accounts with
    over ``busy_rows`` rows are stored apart and grouped across all tasks.  A larger ledger gets more
    buckets, not larger ones.
    """
    rows = valid(spark, base)
    if accounts is not None:
        rows = rows.join(accounts.select(ACCT).distinct(), ACCT, "left_semi")
    counts = stage(rows.groupBy(ACCT).count(), "ledger_rows_per_account", new_work_path(spark, "ledger_rows_per_account"))
    buckets = -(-(counts.agg(F.sum("count")).first()[0] or 0) // BUCKET_ROWS)
    busy = counts.filter(F.col("count") > busy_rows).select(ACCT)
    rows = ledger.enrich_transactions(rows, read_table(spark, base, "txn_details", list(ledger.DETAIL_COLUMNS)))
    if busy.isEmpty():
        return lifetime.lifetime_features(stored_by(rows, ACCT, new_work_path(spark, "ledger_by_account"), buckets), in_task=True)
    rows = stage(rows, "valid_ledger_rows", new_work_path(spark, "valid_ledger_rows"))
    quiet = stored_by(rows.join(busy, ACCT, "left_anti"), ACCT, new_work_path(spark, "ledger_by_account"), buckets)
    spread = stage(rows.join(busy, ACCT, "left_semi"), "busy_ledger_rows", new_work_path(spark, "busy_ledger_rows"))
    return lifetime.lifetime_features(quiet, in_task=True).unionByName(lifetime.lifetime_features(spread))


def approx_amount_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median amount and median gap per account (1% rank error)."""
    return lifetime.approx_medians(valid(spark, base))


# ---------------------------------------------------------------- dimensions and ages


def account_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.account_dimension(
        read_table(spark, base, "bank_accounts"),
        read_table(spark, base, "branches"),
        read_table(spark, base, "account_schemes"),
    )


def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.customer_dimension(
        read_table(spark, base, "holders"),
        read_table(spark, base, "holder_profiles"),
        read_table(spark, base, "holder_products"),
    )


def account_age(spark: SparkSession, base: str) -> DataFrame:
    accounts = read_table(spark, base, "bank_accounts", [ACCT, "account_opening_date"])
    return dimensions.account_age(accounts, valid(spark, base))


def relationship_tenure(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.relationship_tenure(
        read_table(spark, base, "bank_accounts", [ACCT, "account_opening_date"]),
        read_table(spark, base, "account_holders"),
        read_table(spark, base, "holders", ["customer_id", "relationship_start_date"]),
    )


def customer_link_flags(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.customer_link_flags(read_table(spark, base, "account_holders"))


def date_ages(spark: SparkSession, base: str) -> DataFrame:
    cols = ("account_opening_date", "last_mobile_update_date", "last_kyc_date", "freeze_date", "unfreeze_date")
    accounts = read_table(spark, base, "bank_accounts", [ACCT, *cols])
    return encode.date_ages(accounts, cols).select(ACCT, *[f"{c}_days" for c in cols])


def account_open_repair(spark: SparkSession, base: str) -> DataFrame:
    fixed = impute.repair_account_age(account_age(spark, base))
    return fixed.select(ACCT, "account_age_days", "account_open_issue_flag")


def balance_imputation(spark: SparkSession, base: str) -> DataFrame:
    accounts = read_table(spark, base, "bank_accounts", [ACCT, "product_family", "avg_balance", "monthly_avg_balance"])
    return impute.balance_imputation(accounts, account_age(spark, base))


# ---------------------------------------------------------------- encodings


def flag_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Numeric codes of account Y/N flags and categories, plus the first customer's Aadhaar flag."""
    dim = account_dimension(spark, base)
    links = read_table(spark, base, "account_holders")
    holders = read_table(spark, base, "holders", ["customer_id", "aadhaar_available"])
    with_first = dimensions.lookup_via_bridge(dim, links, holders, "aadhaar_available", "_aadhaar")
    yn = ("nomination_flag", "cheque_allowed", "cheque_availed", "kyc_compliant", "rural_branch")
    cats = ("account_status", "product_family", "branch_type", "scheme_code")
    out = encode.encode_ordinal(encode.encode_yes_no(with_first, yn))
    return out.select(ACCT, *yn, *cats, encode.encode_tristate("_aadhaar").alias("aadhaar_code"))


def channel_risk_encoding(spark: SparkSession, base: str) -> DataFrame:
    v = valid(spark, base)
    most = lifetime.most_common(v, "channel", "most_common_channel", "_f")
    least = lifetime.least_common(v, "channel", "least_common_channel")
    return encode.channel_risk_encoding(most, least)


def atm_type_flags(spark: SparkSession, base: str) -> DataFrame:
    stats = lifetime.atm_deposit_stats(valid_enriched(spark, base)).select(ACCT, "atm_deposit_types")
    return encode.atm_type_flags(stats).select(
        ACCT, "atm_deposit_types", "uses_cdm", "uses_crm", "uses_both_atm", "no_atm_deposit"
    )


def imputation_medians(spark: SparkSession, base: str) -> DataFrame:
    """Fill values for numeric account columns, learned on labelled accounts only."""
    cols = ["avg_balance", "monthly_avg_balance", "quarterly_avg_balance", "daily_avg_balance", "num_chequebooks"]
    accounts = read_table(spark, base, "bank_accounts", [ACCT, *cols])
    labels = read_table(spark, base, "mule_labels", [ACCT])
    train = accounts.join(labels.select(ACCT).distinct(), ACCT, "left_semi")
    return impute.exact_medians(train, cols)


def category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Ordinal codes learned on labelled accounts and applied to every account."""
    cols = ["product_family", "account_status", "product_code", "currency_code"]
    accounts = read_table(spark, base, "bank_accounts", [ACCT, *cols])
    labels = read_table(spark, base, "mule_labels", [ACCT])
    return encode.learned_category_codes(accounts, labels.select(ACCT).distinct(), cols)


def approx_counterparty_counts(spark: SparkSession, base: str, rsd: float = 0.02, busy_rows: int = BUSY_ROWS,
                               bucket_rows: int = SKETCHED_ROWS) -> DataFrame:
    """Estimated distinct counterparties per account-month (clean ledger) and per account ('ALL').

    HyperLogLog++ sketches keep a fixed-size state per group, which is far larger than a ledger
    row.  So rows, not sketches, are brought together by account, about ``bucket_rows`` for
    one task, and a larger ledger gets more tasks.  Accounts with over ``busy_rows`` rows are
    few; their partial sketches are merged across tasks, so a collection account with millions of
    counterparties costs the same memory as any other account.  ``rsd`` 0.02
    keeps almost every estimate within 5%; a group without counterparties
    estimates exactly 0.
    """
    # The clean ledger has a row for every valid one, with its counterparty as delivered.
    rows = ledger.clean_ledger(read_table(spark, base, "bank_txns", list(ledger.LEDGER_COLUMNS)), None)
    rows = rows.select(ACCT, "year_month", "counterparty_id")
    counts = stage(rows.groupBy(ACCT).count(), "ledger_rows_per_account", new_work_path(spark, "ledger_rows_per_account"))
    tasks = max(-(-(counts.agg(F.sum("count")).first()[0] or 0) // bucket_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    busy = counts.filter(F.col("count") > busy_rows).select(ACCT)

    def estimates(part: DataFrame) -> DataFrame:
        found = F.approx_count_distinct("counterparty_id", rsd).cast("long").alias("approx_unique_cp")
        overall = part.groupBy(ACCT).agg(found).select(ACCT, F.lit("ALL").alias("year_month"), "approx_unique_cp")
        return part.groupBy(ACCT, "year_month").agg(found).unionByName(overall)

    if busy.isEmpty():
        return estimates(rows.repartition(tasks, ACCT))
    quiet = rows.join(busy, ACCT, "left_anti").repartition(tasks, ACCT)
    return estimates(quiet).unionByName(estimates(rows.join(busy, ACCT, "left_semi")))
