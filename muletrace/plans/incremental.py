"""Restartable and incremental builds of the monthly timeline.

Every timeline measure is computed per account, so the timeline of a set of
accounts depends only on those accounts' ledger rows.  Both jobs here use
that:

* ``monthly_timeline_resume`` splits accounts into hash groups, stages the
  clean ledger partitioned by group, and builds each group's timeline as its
  own job into its own folder, committed by a ``_SUCCESS`` marker.  A rerun
  reuses every committed group and rebuilds the rest, as long as the input files
  are the same; the published table is
  written to a fresh folder and made current by atomically replacing a small
  pointer file, so readers never see a partial table.
* ``timeline_batch_upsert`` merges delivery batches into a stored timeline:
  only accounts with rows in the new batches are recomputed, from their earliest
  new month on (balance and IP comparisons look at the previous row, so later
  months of a touched account can change too).  The stored table is
  partitioned by account group and only touched groups are written again.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muletrace.operators import ledger, timeline
from muletrace.plans.features import BUCKET_ROWS
from muletrace.sources import files, pointers
from muletrace.sources.sinks import new_work_path, shared_dir, stage, stored_by, write_parquet
from muletrace.sources.tables import read_table

ACCT = "account_id"
GROUP = "account_group"
#: Clean ledger columns that the timeline has no use for.
NOT_IN_TIMELINE = ("txn_type", "part_txn_type", "atm_ch", "sub_type", "latitude", "longitude")


def account_group(groups: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(ACCT)), F.lit(groups)).cast("int")


def _home(spark: SparkSession, base: str, name: str) -> str:
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "muletrace-tables", f"{name}-{tag}")


def clean_ledger(spark: SparkSession, base: str, max_batch: int | None = None) -> DataFrame:
    tx = read_table(spark, base, "bank_txns")
    if max_batch is not None:
        tx = tx.filter(F.col("batch_no") <= max_batch)
    return ledger.clean_ledger(tx, read_table(spark, base, "txn_details"))


# ---------------------------------------------------------------- restartable build


def _finished(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """A finished attempt (one with a ``_SUCCESS`` marker) among the folder's entries with this prefix."""
    found = [f"{folder}/{name}" for name in files.names(spark, folder) if name.startswith(f"{prefix}-")]
    return next((path for path in found if files.exists(spark, f"{path}/_SUCCESS")), None)


def build_timeline_groups(
    spark: SparkSession, clean: DataFrame, home: str, groups: int = 8, stop_after: int | None = None
) -> str:
    """Build (or finish) the grouped timeline under ``home``; return the published folder.

    Every attempt writes to a fresh folder; an attempt counts only once its
    ``_SUCCESS`` marker exists, so unfinished attempts of a stopped run are
    ignored rather than overwritten.  ``stop_after`` ends the run with an
    error after that many groups were built in this run; it lets tests
    interrupt a build on purpose.
    """
    staged = _finished(spark, home, f"clean-g{groups}")
    if staged is None:
        staged = pointers.new_version(home, f"clean-g{groups}")
        write_parquet(clean.withColumn(GROUP, account_group(groups)), staged, partition_by=[GROUP])
    built = 0
    parts = []
    for g in range(groups):
        part = _finished(spark, f"{home}/parts-g{groups}/group-{g}", "attempt")
        if part is None:
            if stop_after is not None and built >= stop_after:
                raise RuntimeError(f"timeline build stopped after {built} group(s)")
            part = pointers.new_version(f"{home}/parts-g{groups}/group-{g}", "attempt")
            rows = spark.read.parquet(staged).filter(F.col(GROUP) == g).drop(GROUP)
            write_parquet(timeline.monthly_timeline(rows, sort=False), part)
            built += 1
        parts.append(part)
    published = pointers.new_version(home, "published")
    table = spark.read.parquet(*parts).select(*timeline.TIMELINE_COLUMNS)
    write_parquet(table.repartition(ACCT).sortWithinPartitions(*timeline.KEY), published)
    pointers.publish(spark, home, published)
    return published


def monthly_timeline_resume(spark: SparkSession, base: str, groups: int = 8) -> DataFrame:
    """The monthly timeline, built group by group so that a rerun resumes a stopped build.

    Finished groups belong to the input files that they were built from; after a
    new delivery every group is built again.
    """
    mark = files.input_mark(read_table(spark, base, "bank_txns"), read_table(spark, base, "txn_details"))
    home = f"{_home(spark, base, 'timeline-resume')}/{mark}"
    published = build_timeline_groups(spark, clean_ledger(spark, base), home, groups)
    return spark.read.parquet(published).orderBy(*timeline.KEY)


# ---------------------------------------------------------------- batch upsert


#: Accounts are dealt into this many cells by hash, to pick out ledger rows without a shuffle.
CELLS = 65_536


def near_touched(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of all accounts in ``touched``, and of the few others that share a cell with one.

    However many accounts are touched, only the numbers of their cells are sent to the tasks, and the rows stay where they are.
    """
    cell = account_group(CELLS)
    cells = touched.select(cell.alias("_cell")).distinct()
    return rows.withColumn("_cell", cell).join(F.broadcast(cells), "_cell", "left_semi").drop("_cell")


def ledger_by_month(tx: DataFrame, details: DataFrame) -> DataFrame:
    """The clean ledger with its ``batch_no``, joined to the extension once and stored by account and month."""
    spark = tx.sparkSession
    rows = ledger.clean_ledger(tx, details, keep_batch=True).drop(*NOT_IN_TIMELINE)
    return stored_by(rows, timeline.KEY, new_work_path(spark, "ledger_by_month"), -(-tx.count() // BUCKET_ROWS))


def timeline_of(rows: DataFrame) -> DataFrame:
    """The timeline of rows stored by account and month: only finished months are shuffled, to compare neighbours."""
    return timeline.linked_months(timeline.separate_months(rows))


def recompute_touched(history: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Timeline rows of accounts touched by ``batch_rows``, from their earliest new month on.

    ``history`` is the clean ledger up to and including the batch.  The
    touched accounts' whole history is recomputed, because a month's balance
    and IP comparisons need the previous row, which may lie in an older month.
    """
    first_new = batch_rows.groupBy(ACCT).agg(F.min("year_month").alias("_from"))
    tl = timeline_of(near_touched(history, first_new))
    return tl.join(first_new, ACCT).filter(F.col("year_month") >= F.col("_from")).drop("_from")


def upsert_batch(stored: DataFrame, history: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """``stored`` with every account-month the batch touches replaced or inserted."""
    fresh = recompute_touched(history, batch_rows)
    first_new = batch_rows.groupBy(ACCT).agg(F.min("year_month").alias("_from"))
    kept = stored.join(first_new, ACCT, "left").filter(
        F.col("_from").isNull() | (F.col("year_month") < F.col("_from"))
    ).drop("_from")
    return kept.unionByName(fresh.select(*stored.columns))


def _stored(spark: SparkSession, version: dict) -> DataFrame:
    """The stored timeline of a version, each account group from the folder that holds it."""
    schema = StructType.fromJson(version["schema"])
    tables = [
        spark.read.schema(schema).parquet(root).filter(F.col(GROUP).isin([int(g) for g, r in version["groups"].items() if r == root]))
        for root in sorted(set(version["groups"].values()))
    ]
    return reduce(DataFrame.unionByName, tables)


def _write_groups(rows: DataFrame, home: str, groups: int) -> tuple[str, dict]:
    """Write timeline rows partitioned by account group; return their folder and schema."""
    root = pointers.new_version(home, "rows")
    grouped = rows.select(*timeline.TIMELINE_COLUMNS).withColumn(GROUP, account_group(groups))
    write_parquet(grouped, root, partition_by=[GROUP])
    return root, grouped.schema.jsonValue()


def batch_marks(table: DataFrame) -> dict[str, str]:
    """A checksum of the rows of every delivery batch: one row per batch reaches the driver."""
    row = F.xxhash64(*[F.col(c) for c in sorted(table.columns)])
    marks = table.groupBy("batch_no").agg(F.count("*"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(row)).collect()
    return {str(batch): f"{rows} {total} {mixed}" for batch, rows, total, mixed in marks}


def timeline_batch_upsert(spark: SparkSession, base: str, batch: int | None = None, groups: int = 8) -> DataFrame:
    """The stored timeline of all ledger rows up to batch ``batch`` (default: the latest), brought up to date first.

    Every version of the stored table names its last batch, checksums of the batches that
    it was made from, and the folder of each account group.  The newest version up to ``batch``
    whose batches are unchanged is taken.  All later ledger batches up to ``batch``, and the
    ledger rows to which new extension batches belong, are merged into it together, and only groups with a
    touched account are written again.  After a corrected delivery, the versions made from the old one are left
    aside.  Asking for a stored batch again changes nothing, and earlier batches keep their own versions.
    """
    tx, details = read_table(spark, base, "bank_txns"), read_table(spark, base, "txn_details")
    marks, detail_marks = batch_marks(tx), batch_marks(details)
    batch = max(map(int, marks)) if batch is None else batch
    until = lambda last: {b: mark for b, mark in marks.items() if int(b) <= last}
    home = f"{_home(spark, base, 'timeline-upsert')}/groups-{groups}"
    current = pointers.current(spark, home)
    versions = json.loads(current) if current else []
    usable = [
        v for v in versions
        if v["last"] <= batch and v["ledger"] == until(v["last"]) and v["details"].items() <= detail_marks.items()
    ]

    def publish(last: int, moved: dict, schema: dict) -> dict:
        version = {"last": last, "ledger": until(last), "details": detail_marks, "groups": moved, "schema": schema}
        versions.append(version)
        pointers.publish(spark, home, json.dumps(versions))
        return version

    history = None
    if not usable:
        history = ledger_by_month(tx.filter(F.col("batch_no") <= batch), details)
        root, schema = _write_groups(timeline_of(history.filter(F.col("batch_no") < batch)), home, groups)
        usable = [publish(batch - 1, {str(g): root for g in range(groups)}, schema)]
    version = max(usable, key=lambda v: (v["last"], len(v["details"])))
    late = [int(b) for b in detail_marks if b not in version["details"]]
    if version["last"] < batch or late:
        new = tx.filter(F.col("batch_no").between(version["last"] + 1, batch))
        if late:
            ids = details.filter(F.col("batch_no").isin(late)).select("transaction_id")
            new = new.unionByName(tx.filter(F.col("batch_no") <= version["last"]).join(ids, "transaction_id", "left_semi"))
        # Which months are touched is known without the extension.
        new_rows = ledger.clean_ledger(new, None).select(*timeline.KEY).distinct()
        new_rows = stage(new_rows, "touched_months", new_work_path(spark, "touched_months"))
        if history is None:
            history = ledger_by_month(near_touched(tx.filter(F.col("batch_no") <= batch), new_rows), details)
        touched = [r[GROUP] for r in new_rows.select(account_group(groups).alias(GROUP)).distinct().collect()]
        stored = _stored(spark, version).filter(F.col(GROUP).isin(touched)).drop(GROUP)
        root, schema = _write_groups(upsert_batch(stored, history, new_rows), home, groups)
        version = publish(batch, version["groups"] | {str(g): root for g in touched}, schema)
    return _stored(spark, version).select(*timeline.TIMELINE_COLUMNS).orderBy(*timeline.KEY)
