"""Monthly account timeline: one row per (account, month) with activity.

Plan shape (all from the clean ledger):

* ``month_rows``: one grouped aggregate on (account_id, year_month) for every
  algebraic measure.  Spark aggregates partially before the shuffle, so the
  shuffle carries at most one row per (account, month) per input partition.
* ``distinct_measures``: counterparty and IP distinct counts are taken in two
  levels, first on (account, month, value) and then on (account, month), so a
  collection account with millions of counterparties never builds one huge
  set in one task.
* ``slot_rows``: the "previous transaction" measures (balance reconciliation
  and IP changes) need the account's rows in time order.  Ordering a whole
  account in one task would put a collection account holding a large share
  of the ledger into a single task, so rows are windowed per (account, clock
  hour) instead and each hour's first row is compared with the previous
  active hour's last row on a small per-hour table.  Summing that table by
  day gives the busiest-day peaks.

The three parts are joined on (account_id, year_month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muletrace.config import LedgerRules
from muletrace.functions.columns import r4, ratio

KEY = ["account_id", "year_month"]

TIMELINE_COLUMNS = (
    "account_id",
    "year_month",
    "monthly_txn_count",
    "monthly_total_amount",
    "monthly_avg_amount",
    "monthly_max_amount",
    "monthly_credit",
    "monthly_debit",
    "monthly_credit_count",
    "monthly_debit_count",
    "monthly_credit_debit_ratio",
    "monthly_max_credit_amount",
    "monthly_net_flow",
    "monthly_passthrough_ratio",
    "monthly_unique_cp",
    "monthly_unique_credit_cp",
    "monthly_unique_debit_cp",
    "monthly_structuring_count",
    "monthly_round_count",
    "monthly_round_ratio",
    "monthly_night_txn_count",
    "monthly_night_txn_ratio",
    "monthly_active_days",
    "monthly_txn_per_active_day",
    "monthly_upi_ratio",
    "monthly_cash_ratio",
    "monthly_unique_channels",
    "geo_frac",
    "unique_geo_count",
    "unique_ip_count",
    "ip_change_count",
    "atm_deposit_count",
    "atm_deposit_frac",
    "avg_balance",
    "min_balance",
    "max_balance",
    "balance_volatility",
    "near_zero_balance_count",
    "balance_mismatch_count",
    "ci_ratio",
    "clt_cash_ratio",
    "monthly_max_daily_txn_count",
    "monthly_max_daily_amount",
    "month_first_txn",
    "month_last_txn",
)

# Column blocks of the timeline, by theme.
VOLUME = ("monthly_txn_count", "monthly_total_amount", "monthly_avg_amount", "monthly_max_amount",
          "month_first_txn", "month_last_txn")
FLOWS = ("monthly_credit", "monthly_debit", "monthly_credit_count", "monthly_debit_count",
         "monthly_credit_debit_ratio", "monthly_max_credit_amount", "monthly_net_flow",
         "monthly_passthrough_ratio")
COUNTERPARTIES = ("monthly_unique_cp", "monthly_unique_credit_cp", "monthly_unique_debit_cp")
PATTERNS = ("monthly_structuring_count", "monthly_round_count", "monthly_round_ratio",
            "monthly_night_txn_count", "monthly_night_txn_ratio")
ACTIVITY = ("monthly_active_days", "monthly_txn_per_active_day")
CHANNEL_MIX = ("monthly_upi_ratio", "monthly_cash_ratio", "monthly_unique_channels", "atm_deposit_count",
               "atm_deposit_frac", "ci_ratio", "clt_cash_ratio")
GEO = ("geo_frac", "unique_geo_count")
DAILY_PEAKS = ("monthly_max_daily_txn_count", "monthly_max_daily_amount")
BALANCE = ("avg_balance", "min_balance", "max_balance", "balance_volatility", "near_zero_balance_count",
           "balance_mismatch_count")
IP_CHANGES = ("unique_ip_count", "ip_change_count")


def _signed_amount() -> F.Column:
    return F.when(F.col("is_credit"), F.col("amount")).otherwise(-F.col("amount"))


def month_rows(clean: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Algebraic per-month measures in one grouped aggregate."""
    amt = F.abs(F.col("amount"))
    n = F.count(F.lit(1))
    credit = F.coalesce(F.sum(F.when(F.col("is_credit"), amt)), F.lit(0.0))
    debit = F.coalesce(F.sum(F.when(F.col("is_debit"), amt)), F.lit(0.0))
    g = clean.groupBy(*KEY).agg(
        n.alias("monthly_txn_count"),
        F.sum(amt).alias("monthly_total_amount"),
        F.avg(amt).alias("monthly_avg_amount"),
        F.max(amt).alias("monthly_max_amount"),
        credit.alias("monthly_credit"),
        debit.alias("monthly_debit"),
        F.count_if("is_credit").alias("monthly_credit_count"),
        F.count_if("is_debit").alias("monthly_debit_count"),
        F.coalesce(F.max(F.when(F.col("is_credit"), amt)), F.lit(0.0)).alias("monthly_max_credit_amount"),
        F.sum(F.when(F.col("is_credit"), amt).otherwise(-amt)).alias("monthly_net_flow"),
        F.count_if("is_structuring").alias("monthly_structuring_count"),
        F.count_if("is_round").alias("monthly_round_count"),
        F.count_if("is_night").alias("monthly_night_txn_count"),
        # Days and channels per account-month are bounded (31 days, a few dozen codes).
        F.size(F.collect_set("txn_date")).cast("long").alias("monthly_active_days"),
        F.count_if("is_upi").alias("_upi"),
        F.count_if("is_cash").alias("_cash"),
        F.size(F.collect_set("channel")).cast("long").alias("monthly_unique_channels"),
        F.count("geo_cell").alias("_geo"),
        F.size(F.collect_set("geo_cell")).cast("long").alias("unique_geo_count"),
        F.count_if("is_atm_deposit").alias("atm_deposit_count"),
        F.avg("balance_after").alias("avg_balance"),
        F.min("balance_after").alias("min_balance"),
        F.max("balance_after").alias("max_balance"),
        F.stddev_pop("balance_after").alias("balance_volatility"),
        F.count_if(F.col("balance_after") < rules.near_zero_balance).alias("near_zero_balance_count"),
        F.count_if("is_ci").alias("_ci"),
        F.count_if("is_clt_cash").alias("_clt"),
        F.min("ts").alias("month_first_txn"),
        F.max("ts").alias("month_last_txn"),
    )
    rows = F.col("monthly_txn_count")
    big = F.greatest("monthly_credit", "monthly_debit")
    return g.withColumns(
        {
            "monthly_credit_debit_ratio": r4(ratio(F.col("monthly_credit_count"), F.col("monthly_debit_count"))),
            "monthly_passthrough_ratio": F.when(big > 0, r4(F.least("monthly_credit", "monthly_debit") / big))
            .otherwise(F.lit(0.0)),
            "monthly_round_ratio": r4(F.col("monthly_round_count") / rows),
            "monthly_night_txn_ratio": r4(F.col("monthly_night_txn_count") / rows),
            "monthly_txn_per_active_day": r4(rows / F.col("monthly_active_days")),
            "monthly_upi_ratio": r4(F.col("_upi") / rows),
            "monthly_cash_ratio": r4(F.col("_cash") / rows),
            "geo_frac": r4(F.col("_geo") / rows),
            "atm_deposit_frac": r4(F.col("atm_deposit_count") / rows),
            "ci_ratio": r4(F.col("_ci") / rows),
            "clt_cash_ratio": r4(F.col("_clt") / rows),
        }
    ).drop("_upi", "_cash", "_geo", "_ci", "_clt")


def distinct_measures(clean: DataFrame) -> DataFrame:
    """Distinct counterparties (all, credit, debit) and IPs per month, in two grouping levels."""
    cp = F.struct(F.lit("cp").alias("kind"), F.col("counterparty_id").alias("value"), "is_credit", "is_debit")
    no = F.lit(False)
    ip = F.struct(F.lit("ip").alias("kind"), F.col("ip_address").alias("value"), no.alias("is_credit"), no.alias("is_debit"))
    values = clean.select(*KEY, F.inline(F.array(cp, ip))).filter("value IS NOT NULL")
    per_value = values.groupBy(*KEY, "kind", "value").agg(
        F.max("is_credit").alias("c"), F.max("is_debit").alias("d")
    )
    is_cp = F.col("kind") == "cp"
    return per_value.groupBy(*KEY).agg(
        F.count_if(is_cp).alias("monthly_unique_cp"),
        F.count_if(is_cp & F.col("c")).alias("monthly_unique_credit_cp"),
        F.count_if(is_cp & F.col("d")).alias("monthly_unique_debit_cp"),
        F.count_if(F.col("kind") == "ip").alias("unique_ip_count"),
    )


SLOT = "_slot"


def windowed_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with the previous row's balance and IP inside the same (account, clock hour).

    All timeline parts start from this one frame, so the row shuffle on
    (account_id, hour) happens once and is reused by every part.  An hour lies in one month, which is
    named too, so that rows stored by account and month need no shuffle.
    """
    if "prev_balance" in clean.columns:
        return clean
    clean = clean.withColumn(SLOT, F.date_trunc("hour", "ts"))
    w = Window.partitionBy(*KEY, SLOT).orderBy("ts", "transaction_id")
    return clean.withColumns(
        {
            "signed_amount": _signed_amount(),
            "prev_balance": F.lag("balance_after").over(w),
            "prev_ip": F.lag("ip_address").over(w),
        }
    )


def _mismatch(balance: F.Column, prev: F.Column, signed: F.Column, tol: float) -> F.Column:
    return balance.isNotNull() & prev.isNotNull() & (F.abs(balance - prev - signed) > tol)


def _ip_change(ip: F.Column, prev: F.Column) -> F.Column:
    return ip.isNotNull() & prev.isNotNull() & (ip != prev)


def slot_rows(clean: DataFrame, rules: LedgerRules = LedgerRules(), across_months: bool = True) -> DataFrame:
    """Per (account, hour): row count, absolute amount, and previous-row comparisons.

    Comparisons inside an hour use the hour window; each hour's first row is
    then compared with the previous active hour's last row over the account's
    hours (at most one row per clock hour of the account's history).  Without
    ``across_months``, a month's first row is compared with nothing.
    """
    rows = windowed_rows(clean)
    order = F.struct("ts", "transaction_id")
    first = F.min_by(F.struct("balance_after", "signed_amount", "ip_address"), order)
    last = F.max_by(F.struct("balance_after", "ip_address"), order)
    tol = rules.balance_tolerance
    days = rows.groupBy(*KEY, SLOT).agg(
        F.first("txn_date").alias("txn_date"),
        F.count(F.lit(1)).alias("day_txn_count"),
        F.sum(F.abs("amount")).alias("day_amount"),
        F.count_if(_mismatch(F.col("balance_after"), F.col("prev_balance"), F.col("signed_amount"), tol))
        .alias("inner_mismatch"),
        F.count_if(_ip_change(F.col("ip_address"), F.col("prev_ip"))).alias("inner_ip_change"),
        first.alias("first_row"),
        last.alias("last_row"),
    )
    w = Window.partitionBy("account_id" if across_months else KEY).orderBy(SLOT)
    prev_last = F.lag("last_row").over(w)
    return days.withColumn("_prev_last", prev_last).select(
        "account_id",
        "year_month",
        "txn_date",
        "day_txn_count",
        "day_amount",
        (
            F.col("inner_mismatch")
            + _mismatch(
                F.col("first_row.balance_after"),
                F.col("_prev_last.balance_after"),
                F.col("first_row.signed_amount"),
                tol,
            ).cast("long")
        ).alias("day_mismatch"),
        (
            F.col("inner_ip_change")
            + _ip_change(F.col("first_row.ip_address"), F.col("_prev_last.ip_address")).cast("long")
        ).alias("day_ip_change"),
    )


def day_measures(clean: DataFrame, rules: LedgerRules = LedgerRules(), across_months: bool = True) -> DataFrame:
    """Busiest-day peaks, balance mismatches and IP changes per (account, month)."""
    days = slot_rows(clean, rules, across_months).groupBy(*KEY, "txn_date").agg(
        F.sum("day_txn_count").alias("n"),
        F.sum("day_amount").alias("a"),
        F.sum("day_mismatch").alias("m"),
        F.sum("day_ip_change").alias("i"),
    )
    return days.groupBy(*KEY).agg(
        F.max("n").alias("monthly_max_daily_txn_count"),
        F.max("a").alias("monthly_max_daily_amount"),
        F.sum("m").alias("balance_mismatch_count"),
        F.sum("i").alias("ip_change_count"),
    )


def _joined_parts(rows: DataFrame, rules: LedgerRules, across_months: bool) -> DataFrame:
    return (
        month_rows(rows, rules)
        .join(distinct_measures(rows), KEY, "left")
        .join(day_measures(rows, rules, across_months), KEY, "left")
        .fillna(0, subset=["monthly_unique_cp", "monthly_unique_credit_cp", "monthly_unique_debit_cp",
                           "unique_ip_count"])
        .select(*TIMELINE_COLUMNS)
    )


def monthly_timeline(clean: DataFrame, rules: LedgerRules = LedgerRules(), sort: bool = True) -> DataFrame:
    """The 45-column sparse monthly timeline of every account (idle months have no row)."""
    out = _joined_parts(windowed_rows(clean), rules, across_months=True)
    return out.orderBy(*KEY) if sort else out


def separate_months(clean: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Timeline rows that depend on the rows of their own month only, with that month's ``first_row`` and ``last_row``.

    Such a row stays right whatever happens in other months, so it can be stored and
    replaced by itself.  ``linked_months`` turns the stored rows into the timeline.
    """
    rows = windowed_rows(clean)
    order = F.struct("ts", "transaction_id")
    ends = rows.groupBy(*KEY).agg(
        F.min_by(F.struct("balance_after", "signed_amount", "ip_address"), order).alias("first_row"),
        F.max_by(F.struct("balance_after", "ip_address"), order).alias("last_row"),
    )
    return _joined_parts(rows, rules, across_months=False).join(ends, KEY)


def linked_months(months: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """The timeline from separate months: each month's first row is compared with the last row of the active month before."""
    before = F.lag("last_row").over(Window.partitionBy("account_id").orderBy("year_month"))
    first, last = F.col("first_row"), F.col("_before")
    mismatch = _mismatch(first["balance_after"], last["balance_after"], first["signed_amount"], rules.balance_tolerance)
    change = _ip_change(first["ip_address"], last["ip_address"])
    return months.withColumn("_before", before).withColumns(
        {
            "balance_mismatch_count": F.col("balance_mismatch_count") + mismatch.cast("long"),
            "ip_change_count": F.col("ip_change_count") + change.cast("long"),
        }
    ).select(*TIMELINE_COLUMNS)


def timeline_block(clean: DataFrame, columns: tuple[str, ...], rules: LedgerRules = LedgerRules()) -> DataFrame:
    """A subset of timeline columns, computing only the parts the subset needs.

    Every account-month with a clean row is present; Catalyst prunes the
    unused aggregates of each part.
    """
    distinct_cols = [c for c in columns if c in COUNTERPARTIES + ("unique_ip_count",)]
    day_cols = [c for c in columns if c in DAILY_PEAKS + ("balance_mismatch_count", "ip_change_count")]
    month_cols = [c for c in columns if c not in distinct_cols and c not in day_cols]
    if day_cols:
        clean = windowed_rows(clean)
    out = month_rows(clean, rules).select(*KEY, *month_cols)
    if distinct_cols:
        out = out.join(distinct_measures(clean).select(*KEY, *distinct_cols), KEY, "left").fillna(0, subset=distinct_cols)
    if day_cols:
        out = out.join(day_measures(clean, rules).select(*KEY, *day_cols), KEY, "left")
    return out.select(*KEY, *columns)


def balance_exceptions(clean: DataFrame, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """Clean rows whose balance misses the previous balance plus the signed amount.

    Uses the same per-hour window and hour-boundary step as the timeline, so
    the rows per account-month add up to ``balance_mismatch_count``.
    """
    rows = windowed_rows(clean)
    order = F.struct("ts", "transaction_id")
    slot_last = rows.groupBy(*KEY, SLOT).agg(
        F.max_by(F.col("balance_after"), order).alias("last_balance")
    )
    w = Window.partitionBy("account_id").orderBy(SLOT)
    carried = slot_last.select(
        *KEY, SLOT, F.lag("last_balance").over(w).alias("carried_balance")
    )
    # A row with no earlier row in its hour takes the previous active hour's last balance.
    slot_first = F.row_number().over(Window.partitionBy(*KEY, SLOT).orderBy("ts", "transaction_id"))
    out = (
        rows.withColumn("_rn", slot_first)
        .join(carried, [*KEY, SLOT], "left")
        .withColumn("prev_balance", F.when(F.col("_rn") == 1, F.col("carried_balance")).otherwise(F.col("prev_balance")))
        .filter(_mismatch(F.col("balance_after"), F.col("prev_balance"), F.col("signed_amount"), rules.balance_tolerance))
        .select(
            "transaction_id",
            "account_id",
            "ts",
            "year_month",
            "balance_after",
            "prev_balance",
            "signed_amount",
            (F.col("balance_after") - F.col("prev_balance") - F.col("signed_amount")).alias("difference"),
        )
    )
    return out
