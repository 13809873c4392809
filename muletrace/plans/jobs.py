"""End-to-end jobs over a folder of bank tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  Jobs that publish a table or a file
also write it, under the session's shared folder, and return what they wrote
read back, so callers see exactly the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.operators import detection, ledger, timeline
from muletrace.plans.features import BUCKET_ROWS
from muletrace.sources.sinks import new_work_path, stage, write_account_buckets, write_csv, write_parquet
from muletrace.sources.tables import read_scores, read_table


# ---------------------------------------------------------------- inputs


def txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_txns")


def details(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_details")


def clean(spark: SparkSession, base: str, keep_batch: bool = False) -> DataFrame:
    return ledger.clean_ledger(txns(spark, base), details(spark, base), keep_batch=keep_batch)


def valid(spark: SparkSession, base: str) -> DataFrame:
    return ledger.valid_ledger(txns(spark, base))


def valid_enriched(spark: SparkSession, base: str) -> DataFrame:
    return ledger.valid_enriched_ledger(txns(spark, base), details(spark, base))


def clean_staged(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    """The clean ledger, of some accounts or all, written once to the shared folder and read back.

    The timeline's parts (grouped measures, distinct counts, day measures)
    each prune different columns, so Spark cannot reuse one exchange for
    them; without this step the ledger-extension join, the widest shuffle of
    the pipeline, would run once per part.  Writing the joined rows once also
    cuts the lineage back to the raw batches.
    """
    tx = txns(spark, base)
    if accounts is not None:
        tx = tx.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    rows = ledger.clean_ledger(tx, details(spark, base))
    return stage(rows, "clean_ledger_rows", new_work_path(spark, "clean_ledger_rows"))


def clean_without_extension(spark: SparkSession, base: str) -> DataFrame:
    """The clean ledger for measures that need no extension column, straight from the ledger."""
    return ledger.clean_ledger(txns(spark, base), None)


def timeline_df(spark: SparkSession, base: str, sort: bool = False, accounts: DataFrame | None = None) -> DataFrame:
    """The monthly timeline, of some accounts or all; each account's values depend on its own rows only."""
    return timeline.monthly_timeline(clean_staged(spark, base, accounts), sort=sort)


# ---------------------------------------------------------------- ledger and timeline


def ledger_clean_bucketed(spark: SparkSession, base: str, buckets: int | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Clean every ledger row and store the result bucketed and sorted by account.

    The bucket count defaults to the session's shuffle partitions, or to one bucket per
    ``bucket_rows`` ledger rows if that is more.  The join to the extension has as many
    tasks, so that a larger ledger gets more tasks, not larger ones.
    """
    tx = txns(spark, base)
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-tx.count() // bucket_rows))
    out = new_work_path(spark, "clean_ledger")
    rows = ledger.clean_ledger(tx, details(spark, base).repartition(buckets, "transaction_id"))
    return write_account_buckets(rows, "clean_ledger", out, buckets)


def monthly_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Build the monthly timeline, publish it as Parquet and return the published table."""
    out = new_work_path(spark, "monthly_timeline")
    write_parquet(timeline_df(spark, base, sort=True), out)
    return spark.read.parquet(out).orderBy(*timeline.KEY)


def _block(columns: tuple[str, ...], rows=clean_staged):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return timeline.timeline_block(rows(spark, base), columns)

    return job


monthly_volume = _block(timeline.VOLUME, clean_without_extension)
monthly_flows = _block(timeline.FLOWS, clean_without_extension)
monthly_counterparties = _block(timeline.COUNTERPARTIES, clean_without_extension)
monthly_patterns = _block(timeline.PATTERNS, clean_without_extension)
monthly_activity = _block(timeline.ACTIVITY, clean_without_extension)
monthly_channel_mix = _block(timeline.CHANNEL_MIX)
monthly_geo = _block(timeline.GEO)
monthly_daily_peaks = _block(timeline.DAILY_PEAKS, clean_without_extension)
monthly_balance = _block(timeline.BALANCE)
monthly_ip_changes = _block(timeline.IP_CHANGES)


def passthrough_account_months(spark: SparkSession, base: str) -> DataFrame:
    """Account-months ranked by how much incoming money leaves again."""
    cols = ("monthly_txn_count", "monthly_total_amount", "monthly_credit", "monthly_debit", "monthly_net_flow",
            "monthly_passthrough_ratio")
    return timeline.timeline_block(clean_without_extension(spark, base), cols).orderBy(
        F.desc("monthly_passthrough_ratio"), F.desc("monthly_total_amount"), "account_id", "year_month"
    )


def balance_exceptions(spark: SparkSession, base: str) -> DataFrame:
    return timeline.balance_exceptions(clean_staged(spark, base))


def monthly_account_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio activity per month, from the monthly timeline."""
    tl = timeline.timeline_block(
        clean_without_extension(spark, base),
        ("monthly_txn_count", "monthly_total_amount", "monthly_structuring_count", "monthly_night_txn_count",
         "monthly_passthrough_ratio", "monthly_credit", "monthly_debit"),
    )
    passthrough = (F.col("monthly_passthrough_ratio") >= 0.9) & (F.col("monthly_credit") > 0) & (F.col("monthly_debit") > 0)
    return (
        tl.groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("active_accounts"),
            F.sum("monthly_txn_count").alias("transactions"),
            F.sum("monthly_total_amount").alias("total_amount"),
            F.sum("monthly_structuring_count").alias("structuring"),
            F.sum("monthly_night_txn_count").alias("night_txns"),
            F.count_if(passthrough).alias("passthrough_accounts"),
        )
        .orderBy("year_month")
    )


# ---------------------------------------------------------------- detection


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """The upstream scores, validated: headers normalised, NaN and junk scores as null."""
    return read_scores(spark, base)


def read_predictions(spark: SparkSession, base: str) -> DataFrame:
    return predictions(spark, base)


def mule_timeline(spark: SparkSession, base: str, preds: DataFrame | None = None) -> DataFrame:
    """Timeline rows of predicted mules, by the upstream scores or others, written once to the shared folder and read back.

    Detection reads these rows several times (feature maxima, baselines,
    windows); storing them cuts the lineage back to the ledger.
    """
    preds = predictions(spark, base) if preds is None else preds
    rows = timeline_df(spark, base, accounts=detection.mule_accounts(preds))
    return stage(rows, "mule_timeline", new_work_path(spark, "mule_timeline"))


def _windows(spark: SparkSession, base: str, preset) -> DataFrame:
    return detection.suspicious_windows(mule_timeline(spark, base), predictions(spark, base), preset)


def month_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return detection.month_anomaly_scores(mule_timeline(spark, base), predictions(spark, base))


def suspicious_windows_robust(spark: SparkSession, base: str) -> DataFrame:
    """Default detection: robust month z-scores; writes the windows CSV and returns the rows."""
    out = _windows(spark, base, detection.ROBUST)
    write_csv(out, new_work_path(spark, "suspicious_windows_robust"))
    return out


def suspicious_windows_zscore(spark: SparkSession, base: str) -> DataFrame:
    out = _windows(spark, base, detection.ZSCORE)
    write_csv(out, new_work_path(spark, "suspicious_windows_zscore"))
    return out


def suspicious_windows_basic(spark: SparkSession, base: str) -> DataFrame:
    out = detection.suspicious_windows_basic(mule_timeline(spark, base), predictions(spark, base))
    write_csv(out, new_work_path(spark, "suspicious_windows_basic"))
    return out


def window_summary(spark: SparkSession, base: str) -> DataFrame:
    return detection.window_summary(_windows(spark, base, detection.ROBUST))


def top_suspects(spark: SparkSession, base: str) -> DataFrame:
    return detection.top_suspects(_windows(spark, base, detection.ROBUST))


def explain_accounts(spark: SparkSession, base: str, accounts: DataFrame | None = None) -> DataFrame:
    preds = predictions(spark, base)
    chosen = accounts if accounts is not None else detection.mule_accounts(preds)
    return detection.explain_accounts(timeline_df(spark, base, accounts=chosen), chosen)


def mules_without_timeline(spark: SparkSession, base: str) -> DataFrame:
    return detection.missing_from_timeline(predictions(spark, base), clean_without_extension(spark, base))


def build_submission(spark: SparkSession, base: str) -> DataFrame:
    """Submission rows for the scoring list; written as CSV after checking the row count."""
    scoring = read_table(spark, base, "scoring_accounts")
    out = detection.build_submission(scoring, predictions(spark, base), _windows(spark, base, detection.ROBUST))
    path = new_work_path(spark, "submission")
    write_csv(out, path)
    written = spark.read.option("header", "true").csv(path).count()
    expected = scoring.count()
    if written != expected:
        raise RuntimeError(f"submission has {written} rows but the scoring list has {expected}")
    return out
