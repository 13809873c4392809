"""Lifetime account features: one row per account over its whole history.

Computed on the valid ledger with values exactly as delivered (signed
amounts, codes as stored).  Each block is a grouped aggregate on
``account_id``; Spark aggregates partially before the shuffle, so a very busy
account contributes one partial row per input partition rather than all its
rows.  Measures defined on time buckets or categories are taken in two
levels: first per (account, bucket) or (account, value), then per account.

Time buckets use whole seconds since 1970-01-01 of the ``timestamp_ntz``
column, so they do not depend on the session time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muletrace.functions.columns import epoch_seconds, haversine_km, ratio
from muletrace.functions.medians import exact_median, median_in_task

ACCT = "account_id"


def _with_buckets(v: DataFrame) -> DataFrame:
    sec = epoch_seconds("ts")
    return v.withColumns(
        {
            "_sec": sec,
            "_hour": F.floor(sec / 3600),
            "_day": F.to_date("ts"),
        }
    )


def measured(v: DataFrame, *blocks) -> DataFrame:
    """The columns of several blocks, one row per account, from one pass over the rows.

    A block returns its aggregates and the columns computed from them, each by name.
    """
    found = [block() for block in blocks]
    aggregates = {name: value for parts, _ in found for name, value in parts.items()}
    columns = {name: value for _, outputs in found for name, value in outputs.items()}
    rows = v.groupBy(ACCT).agg(*[value.alias(name) for name, value in aggregates.items()])
    return rows.select(ACCT, *[value.alias(name) for name, value in columns.items()])


def _as_is(**aggregates: F.Column):
    """A block whose aggregates are its columns."""
    return aggregates, {name: F.col(name) for name in aggregates}


# ------------------------------------------------------------------ activity and categories


def activity_counts(v: DataFrame) -> DataFrame:
    """Rows and distinct codes, counted over the few pairs of codes that an account uses."""
    return v.groupBy(ACCT, "mcc_code", "channel").agg(F.count("*").alias("n")).groupBy(ACCT).agg(
        F.sum("n").alias("total_transactions"),
        F.count_distinct("mcc_code").alias("unique_mcc_count"),
        F.count_distinct("channel").alias("unique_channel_count"),
    )


def _category_use(v: DataFrame, c: str, **columns: F.Column) -> DataFrame:
    """``columns`` per account, from its rows and extreme amounts per value of ``c``; the null value is a group of its own."""
    used = v.groupBy(ACCT, c).agg(F.count("*").alias("n"), F.max("amount").alias("most"), F.min("amount").alias("least"))
    return used.groupBy(ACCT).agg(*[column.alias(name) for name, column in columns.items()])


def _most_frequent(c: str) -> F.Column:
    """Most frequent non-null value; ties to the smallest."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col("n")).alias("k"), F.col(c).alias("v"))))["v"]


def _least_frequent(c: str) -> F.Column:
    """Value of the smallest group; among ties the null group wins, then the smallest value."""
    return F.min(F.struct(F.col("n"), F.col(c).isNotNull().alias("nn"), F.col(c).alias("v")))["v"]


def _at_extreme(pick, amount: str, c: str) -> F.Column:
    known = F.col(amount).isNotNull() & F.col(c).isNotNull()
    return pick(F.when(known, F.struct(F.col(amount).alias("a"), F.col(c).alias("v"))))["v"]


def most_common(v: DataFrame, c: str, value_name: str, freq_name: str) -> DataFrame:
    """Most frequent non-null value and the largest group count (null group included)."""
    return _category_use(v, c, **{value_name: _most_frequent(c), freq_name: F.max("n")})


def least_common(v: DataFrame, c: str, value_name: str) -> DataFrame:
    return _category_use(v, c, **{value_name: _least_frequent(c)})


def most_common_category(v: DataFrame) -> DataFrame:
    return most_common(v, "mcc_code", "most_common_mcc", "max_mcc_frequency").join(
        most_common(v, "channel", "most_common_channel", "max_channel_frequency"), ACCT
    ).select(ACCT, "most_common_mcc", "max_mcc_frequency", "most_common_channel", "max_channel_frequency")


def least_common_category(v: DataFrame) -> DataFrame:
    return least_common(v, "channel", "least_common_channel").join(
        least_common(v, "mcc_code", "least_common_mcc_code"), ACCT
    )


def category_at_extreme(v: DataFrame) -> DataFrame:
    """Code on the largest and the smallest amount; ties to the greatest (max) or smallest (min) code."""

    def codes(c: str, name: str) -> DataFrame:
        return _category_use(v, c, **{
            f"{name}_max_amount": _at_extreme(F.max, "most", c), f"{name}_min_amount": _at_extreme(F.min, "least", c),
        })

    return codes("mcc_code", "mcc").join(codes("channel", "channel"), ACCT)


def categories(v: DataFrame) -> DataFrame:
    """The columns of the four blocks above, from one grouping per code."""
    mcc, channel = "mcc_code", "channel"
    return _category_use(
        v, mcc, total_transactions=F.sum("n"), unique_mcc_count=F.count(mcc), most_common_mcc=_most_frequent(mcc),
        max_mcc_frequency=F.max("n"), least_common_mcc_code=_least_frequent(mcc),
        mcc_max_amount=_at_extreme(F.max, "most", mcc), mcc_min_amount=_at_extreme(F.min, "least", mcc),
    ).join(_category_use(
        v, channel, unique_channel_count=F.count(channel), most_common_channel=_most_frequent(channel),
        max_channel_frequency=F.max("n"), least_common_channel=_least_frequent(channel),
        channel_max_amount=_at_extreme(F.max, "most", channel), channel_min_amount=_at_extreme(F.min, "least", channel),
    ), ACCT)


def category_diversity(v: DataFrame) -> DataFrame:
    """Mean distinct codes per active hour and day; MCC means truncated, channel means rounded."""
    b = _with_buckets(v)

    def per(bucket: str, suffix: str) -> DataFrame:
        g = b.groupBy(ACCT, bucket).agg(
            F.size(F.collect_set("mcc_code")).alias("m"), F.size(F.collect_set("channel")).alias("c")
        )
        return g.groupBy(ACCT).agg(
            F.floor(F.avg("m")).cast("long").alias(f"avg_unique_mcc_per_{suffix}"),
            F.round(F.avg("c"), 0).cast("long").alias(f"avg_unique_channel_per_{suffix}"),
        )

    return per("_hour", "hour").join(per("_day", "day"), ACCT).select(
        ACCT, "avg_unique_mcc_per_hour", "avg_unique_mcc_per_day", "avg_unique_channel_per_hour",
        "avg_unique_channel_per_day",
    )


# ------------------------------------------------------------------ amounts and timing


def _amounts():
    return _as_is(
        total_transaction_amount=F.sum("amount"),
        avg_transaction_amount=F.avg("amount"),
        max_transaction_amount=F.max("amount"),
        min_transaction_amount=F.min("amount"),
        std_transaction_amount=F.stddev_pop("amount"),
    )


def median_amount(v: DataFrame) -> DataFrame:
    return exact_median(v, [ACCT], "amount", "median_transaction_amount")


def amount_stats(v: DataFrame) -> DataFrame:
    """Sum, mean, extremes, population deviation and exact median of the amounts."""
    return measured(v, _amounts).join(median_amount(v), ACCT, "left")


def _credit_debit():
    is_c, is_d = F.col("txn_type") == "C", F.col("txn_type") == "D"
    aggregates = {
        "total_credit_amount": F.coalesce(F.sum(F.when(is_c, F.col("amount"))), F.lit(0.0)),
        "total_debit_amount": F.coalesce(F.sum(F.when(is_d, F.col("amount"))), F.lit(0.0)),
        "max_credit_amount": F.max(F.when(is_c, F.col("amount"))),
        "max_debit_amount": F.max(F.when(is_d, F.col("amount"))),
        "_credits": F.count_if(is_c),
        "_debits": F.count_if(is_d),
        "_n": F.count("*"),
    }
    amounts = {name: F.col(name) for name in aggregates if not name.startswith("_")}
    return aggregates, amounts | {
        "credit_debit_ratio": ratio(F.col("total_credit_amount"), F.col("total_debit_amount")),
        "credit_ratio": F.col("_credits") / F.col("_n"),
        "debit_ratio": F.col("_debits") / F.col("_n"),
    }


def credit_debit_stats(v: DataFrame) -> DataFrame:
    return measured(v, _credit_debit)


def transaction_gaps(v: DataFrame) -> DataFrame:
    """Seconds from each row's predecessor in its account (by time, then id); one row per gap.

    The account's rows are ordered per (account, clock hour) and each hour's
    first row is matched to the previous active hour's last time on the small
    per-hour table, so no task has to order one whole account.
    """
    w = Window.partitionBy(ACCT, "_day").orderBy("ts", "transaction_id")
    rows = v.select(ACCT, "ts", "transaction_id", F.date_trunc("hour", "ts").alias("_day"))
    inner = rows.withColumn("_prev", F.lag("ts").over(w)).filter(F.col("_prev").isNotNull()).select(
        ACCT, F.expr("timestampdiff(MICROSECOND, _prev, ts)").alias("_us")
    )
    days = rows.groupBy(ACCT, "_day").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    wd = Window.partitionBy(ACCT).orderBy("_day")
    boundary = days.withColumn("_prev", F.lag("_last").over(wd)).filter(F.col("_prev").isNotNull()).select(
        ACCT, F.expr("timestampdiff(MICROSECOND, _prev, _first)").alias("_us")
    )
    return inner.unionByName(boundary).select(ACCT, (F.col("_us") / F.lit(1e6)).alias("gap_seconds"))


def _mean_gap():
    aggregates = {"_n": F.count("*"), "_span": F.expr("timestampdiff(MICROSECOND, min(ts), max(ts))")}
    mean = F.when(F.col("_n") > 1, F.col("_span") / F.lit(1e6) / (F.col("_n") - 1))
    return aggregates, {"avg_time_between_txn_sec": mean}


def median_amount_in_task(v: DataFrame) -> DataFrame:
    return median_in_task(v, [ACCT], "amount", "median_transaction_amount")


def median_gap_in_task(v: DataFrame) -> DataFrame:
    """The median gap, with each account's rows put in order by one task."""
    before = F.lag("ts").over(Window.partitionBy(ACCT).orderBy("ts", "transaction_id"))
    gaps = v.select(ACCT, "ts", before.alias("_prev")).select(ACCT, (F.expr("timestampdiff(MICROSECOND, _prev, ts)") / F.lit(1e6)).alias("gap_seconds"))
    return median_in_task(gaps, [ACCT], "gap_seconds", "median_time_between_txn_sec")


def median_gap(v: DataFrame) -> DataFrame:
    return exact_median(transaction_gaps(v), [ACCT], "gap_seconds", "median_time_between_txn_sec")


def interarrival_stats(v: DataFrame) -> DataFrame:
    """Mean gap = (last - first) / (rows - 1); exact median over the gap rows."""
    return measured(v, _mean_gap).join(median_gap(v), ACCT, "left")


def burst_peaks(v: DataFrame) -> DataFrame:
    """Largest row count in fixed 10-minute, hour, day and Monday-based week buckets."""
    ten = v.groupBy(ACCT, F.floor(epoch_seconds("ts") / 600).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    # Each level adds up the one before and carries its peaks, so the rows are read once.
    peaks: list[str] = []
    rows = ten
    # 1970-01-01 was a Thursday: shifting day numbers by 3 makes weeks start on Monday.
    for name, bucket in (
        ("max_txn_10min", F.col("b") / 6), ("max_txn_1hr", F.col("b") / 24), ("max_txn_1day", (F.col("b") + 3) / 7),
    ):
        rows = rows.groupBy(ACCT, F.floor(bucket).alias("b")).agg(
            F.sum("n").alias("n"), F.max("n").alias(name), *[F.max(p).alias(p) for p in peaks]
        )
        peaks.append(name)
    return rows.groupBy(ACCT).agg(*[F.max(p).alias(p) for p in peaks], F.max("n").alias("max_txn_1week"))


def _velocity():
    sec = epoch_seconds("ts")
    aggregates = {"_n": F.count("*"), "_first": F.min("ts"), "_last": F.max("ts"), "_first_sec": F.min(sec), "_last_sec": F.max(sec)}
    hours = F.floor(F.col("_last_sec") / 3600) - F.floor(F.col("_first_sec") / 3600)
    days = F.datediff(F.to_date("_last"), F.to_date("_first"))
    weeks = F.floor(days / 7)
    months = (F.year("_last") - F.year("_first")) * 12 + (F.month("_last") - F.month("_first"))
    n = F.col("_n").cast("double")
    return aggregates, {
        "avg_txn_per_hr": n / (hours + 1),
        "avg_txn_per_day": n / (days + 1),
        "avg_txn_per_week": n / (weeks + 1),
        "avg_txn_per_month": n / (months + 1),
    }


def transaction_velocity(v: DataFrame) -> DataFrame:
    """rows / (span + 1) with spans counted in calendar boundaries crossed."""
    return measured(v, _velocity)


def _day_night():
    h = F.hour("ts")
    aggregates = {"_night": F.count_if(h.between(0, 6)), "_daytime": F.count_if(h.between(7, 22)), "_n": F.count("*")}
    return aggregates, {"night_txn_rate": F.col("_night") / F.col("_n"), "day_txn_rate": F.col("_daytime") / F.col("_n")}


def day_night_rates(v: DataFrame) -> DataFrame:
    return measured(v, _day_night)


def rapid_passthrough(v: DataFrame) -> DataFrame:
    """Same-day, same-amount groups holding a credit and a debit; accounts without any are absent."""
    groups = v.groupBy(ACCT, F.to_date("ts").alias("d"), "amount").agg(
        F.max(F.col("txn_type") == "C").alias("c"), F.max(F.col("txn_type") == "D").alias("dd")
    )
    return groups.filter(F.col("c") & F.col("dd")).groupBy(ACCT).agg(
        F.count(F.lit(1)).alias("rapid_passthrough_count")
    )


# ------------------------------------------------------------------ counterparties


def counterparty_stats(v: DataFrame) -> DataFrame:
    """Distinct counterparties, counted over one row per (account, counterparty)."""
    known = F.col("counterparty_id").isNotNull()
    pairs = v.groupBy(ACCT, "counterparty_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("txn_type") == "C").alias("c"),
        F.count_if(F.col("txn_type") == "D").alias("d"),
    )
    g = pairs.groupBy(ACCT).agg(
        F.sum("n").alias("_n"),
        F.count("counterparty_id").alias("unique_counterparty_count"),
        F.count_if(known & (F.col("c") > 0)).alias("unique_credit_counterparty_count"),
        F.count_if(known & (F.col("d") > 0)).alias("unique_debit_counterparty_count"),
    )
    return g.select(
        ACCT,
        "unique_counterparty_count",
        ((F.col("_n") - F.col("unique_counterparty_count")) / F.col("_n")).alias("repeated_counterparty_frequency"),
        "unique_credit_counterparty_count",
        "unique_debit_counterparty_count",
    )


def counterparty_velocity(v: DataFrame) -> DataFrame:
    b = _with_buckets(v)

    def per(bucket: str, suffix: str) -> DataFrame:
        g = b.groupBy(ACCT, bucket).agg(
            F.count("*").alias("n"), F.count_distinct("counterparty_id").alias("u")
        )
        return g.groupBy(ACCT).agg(
            F.avg("u").alias(f"avg_unique_counterparty_{suffix}"),
            F.max("u").alias(f"max_unique_counterparty_{suffix}"),
            F.avg((F.col("n") - F.col("u")) / F.col("n")).alias(f"avg_repeated_counterparty_freq_{suffix}"),
        )

    return per("_hour", "1hr").join(per("_day", "1day"), ACCT)


# ------------------------------------------------------------------ extension: geo, IP, ATM, balance, subtypes


def geo_coverage(ve: DataFrame) -> DataFrame:
    g = ve.groupBy(ACCT).agg(
        F.count("latitude").alias("geo_txn_count"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("latitude", "longitude").alias("unique_geo_count"),
    )
    return g.select(
        ACCT, "geo_txn_count", (F.col("geo_txn_count") / F.col("_n")).alias("geo_frac"), "unique_geo_count",
        (F.col("geo_txn_count") > 0).cast("int").alias("has_geo_flag"),
    )


def _geo_spread():
    aggregates = {"_south": F.min("latitude"), "_west": F.min("longitude"), "_north": F.max("latitude"), "_east": F.max("longitude")}
    return aggregates, {"geo_bbox_km": haversine_km(*[F.col(side) for side in aggregates])}


def geo_spread(ve: DataFrame) -> DataFrame:
    return measured(ve, _geo_spread)


def ip_concentration(ve: DataFrame) -> DataFrame:
    rows = ve.groupBy(ACCT).agg(F.count("*").alias("_n"))
    per_ip = ve.filter(F.col("ip_address").isNotNull()).groupBy(ACCT, "ip_address").agg(F.count("*").alias("k"))
    ips = per_ip.groupBy(ACCT).agg(
        F.sum("k").alias("ip_txn_count"), F.count(F.lit(1)).alias("unique_ip_count"), F.max("k").alias("top_ip_count")
    )
    j = rows.join(ips, ACCT, "left")
    return j.select(
        ACCT,
        F.coalesce("ip_txn_count", F.lit(0)).alias("ip_txn_count"),
        (F.coalesce("ip_txn_count", F.lit(0)) / F.col("_n")).alias("ip_frac"),
        F.coalesce("unique_ip_count", F.lit(0)).alias("unique_ip_count"),
        "top_ip_count",
        (F.col("top_ip_count") / F.col("ip_txn_count")).alias("top_ip_share"),
    )


def ip_velocity(ve: DataFrame) -> DataFrame:
    b = _with_buckets(ve.filter(F.col("ip_address").isNotNull()))

    def per(bucket: str, suffix: str) -> DataFrame:
        g = b.groupBy(ACCT, bucket).agg(F.count_distinct("ip_address").alias("u"))
        return g.groupBy(ACCT).agg(
            F.round(F.avg("u"), 0).cast("long").alias(f"avg_unique_ip_{suffix}"), F.max("u").alias(f"max_unique_ip_{suffix}")
        )

    return per("_hour", "hour").join(per("_day", "day"), ACCT).select(
        ACCT, "avg_unique_ip_hour", "avg_unique_ip_day", "max_unique_ip_hour", "max_unique_ip_day"
    )


def _atm_deposits():
    aggregates = {"_deposits": F.count_if(F.col("atm_deposit_channel_code").isin("CDM", "CRM")), "_n": F.count("*")}
    return aggregates, {"atm_deposit_count": F.col("_deposits"), "atm_deposit_frac": F.col("_deposits") / F.col("_n")}


def atm_deposit_types(ve: DataFrame) -> DataFrame:
    """The deposit codes of each account that has any, sorted and joined by commas."""
    codes = ve.select(ACCT, "atm_deposit_channel_code").filter("atm_deposit_channel_code IS NOT NULL").distinct()
    listed = F.array_join(F.array_sort(F.collect_set("atm_deposit_channel_code")), ",")
    return codes.groupBy(ACCT).agg(listed.alias("atm_deposit_types"))


def atm_deposit_stats(ve: DataFrame) -> DataFrame:
    return measured(ve, _atm_deposits).join(atm_deposit_types(ve), ACCT, "left")


def _balances():
    bal = F.col("balance_after_transaction")
    return _as_is(
        avg_balance=F.avg(bal),
        min_balance=F.min(bal),
        max_balance=F.max(bal),
        avg_balance_credit=F.avg(F.when(F.col("txn_type") == "C", bal)),
        avg_balance_debit=F.avg(F.when(F.col("txn_type") == "D", bal)),
    )


def balance_stats(ve: DataFrame) -> DataFrame:
    return measured(ve, _balances)


def _subtypes():
    sub, part = F.col("transaction_sub_type"), F.col("part_transaction_type")

    def share(cond: F.Column) -> F.Column:
        return F.count_if(cond) / F.count("*")

    return _as_is(
        clt_cash_ratio=share(sub == "CLT_CASH"),
        loan_ratio=share(sub == "LOAN"),
        normal_ratio=share(sub == "NORMAL"),
        ci_ratio=share(part == "CI"),
        bi_ratio=share(part == "BI"),
        ip_ratio=share(part == "IP"),
        ic_ratio=share(part == "IC"),
    )


def subtype_mix(ve: DataFrame) -> DataFrame:
    return measured(ve, _subtypes)


# ------------------------------------------------------------------ assembly

#: Blocks that are plain aggregates of an account's rows, taken in one pass.
PLAIN_BLOCKS = (_amounts, _credit_debit, _mean_gap, _velocity, _day_night, _geo_spread, _balances, _subtypes, _atm_deposits)
#: Blocks that group by something else first.
GROUPED_BLOCKS = (
    categories,
    category_diversity,
    burst_peaks,
    rapid_passthrough,
    counterparty_stats,
    counterparty_velocity,
    geo_coverage,
    ip_concentration,
    ip_velocity,
    atm_deposit_types,
)
#: The columns after the account id.
LIFETIME_COLUMNS = (
    "total_transaction_amount", "avg_transaction_amount", "max_transaction_amount", "min_transaction_amount",
    "std_transaction_amount", "total_credit_amount", "total_debit_amount", "max_credit_amount", "max_debit_amount",
    "credit_debit_ratio", "credit_ratio", "debit_ratio", "avg_time_between_txn_sec", "avg_txn_per_hr", "avg_txn_per_day",
    "avg_txn_per_week", "avg_txn_per_month", "night_txn_rate", "day_txn_rate", "geo_bbox_km", "avg_balance", "min_balance",
    "max_balance", "avg_balance_credit", "avg_balance_debit", "clt_cash_ratio", "loan_ratio", "normal_ratio", "ci_ratio",
    "bi_ratio", "ip_ratio", "ic_ratio", "mcc_max_amount", "mcc_min_amount", "channel_max_amount", "channel_min_amount",
    "atm_deposit_count", "atm_deposit_frac", "atm_deposit_types", "median_transaction_amount", "median_time_between_txn_sec",
    "total_transactions", "unique_mcc_count", "unique_channel_count", "most_common_mcc", "max_mcc_frequency",
    "most_common_channel", "max_channel_frequency", "least_common_channel", "least_common_mcc_code",
    "avg_unique_mcc_per_hour", "avg_unique_mcc_per_day", "avg_unique_channel_per_hour", "avg_unique_channel_per_day",
    "max_txn_10min", "max_txn_1hr", "max_txn_1day", "max_txn_1week", "rapid_passthrough_count", "unique_counterparty_count",
    "repeated_counterparty_frequency", "unique_credit_counterparty_count", "unique_debit_counterparty_count",
    "avg_unique_counterparty_1hr", "max_unique_counterparty_1hr", "avg_repeated_counterparty_freq_1hr",
    "avg_unique_counterparty_1day", "max_unique_counterparty_1day", "avg_repeated_counterparty_freq_1day", "geo_txn_count",
    "geo_frac", "unique_geo_count", "has_geo_flag", "ip_txn_count", "ip_frac", "unique_ip_count", "top_ip_count",
    "top_ip_share", "avg_unique_ip_hour", "avg_unique_ip_day", "max_unique_ip_hour", "max_unique_ip_day",
)


def lifetime_features(ve: DataFrame, in_task: bool = False) -> DataFrame:
    """All 82 lifetime columns, one row per account with a valid ledger row.

    ``ve`` is read once for all plain aggregates and once or more per grouped
    block, so pass a stored table.  If it is stored by account, no block and no join
    moves a row.  Accounts missing from a block get nulls.  With ``in_task``, medians are
    found by putting each account's rows in order in one task, which no account may be too busy for.
    """
    medians = (median_amount_in_task, median_gap_in_task) if in_task else (median_amount, median_gap)
    out = measured(ve, *PLAIN_BLOCKS)
    for block in (*medians, *GROUPED_BLOCKS):
        out = out.join(block(ve), ACCT, "left")
    return out.select(ACCT, *LIFETIME_COLUMNS)


def approx_medians(v: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median amount and median gap per account.

    ``percentile_approx`` keeps a bounded quantile sketch per account and
    merges partial sketches across tasks, so an account holding a large share
    of the ledger never has all its values in one buffer.  With ``accuracy``
    1000 the returned element's rank is within 0.1% of the row count of the
    exact median rank.
    """
    amounts = v.groupBy(ACCT).agg(F.percentile_approx("amount", 0.5, accuracy).alias("median_transaction_amount"))
    gaps = transaction_gaps(v).groupBy(ACCT).agg(
        F.percentile_approx("gap_seconds", 0.5, accuracy).alias("median_time_between_txn_sec")
    )
    return amounts.join(gaps, ACCT, "left")
