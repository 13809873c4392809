"""Writers: Parquet and CSV sinks, the account-bucketed ledger, and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from muletrace.sources import files, pointers


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder, which is
    then the context's; on a cluster the setting is required.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="muletrace-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    base = shared_dir(spark)
    return os.path.join(base, "muletrace-work", f"{name}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Snappy Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header; nulls are empty fields.  ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_account_buckets(
    df: DataFrame, table: str, path: str, buckets: int, key: str = "account_id", sort_by: tuple[str, ...] = ("ts",)
) -> DataFrame:
    """Store a table bucketed by account so that no account spans two buckets.

    Later jobs that group or window by account on this table read it without
    a shuffle.  The write replaces earlier output of the same table.
    """
    spark = df.sparkSession
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key, *sort_by)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def stored_by(df: DataFrame, key: str | list[str], path: str, least_buckets: int = 1) -> DataFrame:
    """Write rows bucketed by ``key``, one column or several, and read them back, so that grouping and joining by the key needs no shuffle.

    All rows of a key lie in one bucket.  Buckets are as many as the session's shuffle partitions, or ``least_buckets``
    if that is more.
    """
    spark = df.sparkSession
    buckets = max(least_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = f"stored_{uuid.uuid4().hex}"
    keys = [key] if isinstance(key, str) else key
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    # Only the catalog's entry goes; the files stay, and the result reads them.
    spark.sql(f"DROP TABLE {name}")
    return rows


def stage(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Name an intermediate result.

    Without ``path`` it becomes a temporary view.  With ``path`` it is written
    once as Parquet and read back, which cuts the lineage.
    """
    spark = df.sparkSession
    if path is None:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    write_parquet(df, path)
    out = spark.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def stage_for(inputs: list[DataFrame], name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``, made once and read again as long as the files behind ``inputs`` are the same.

    Only a completely written result is ever read, and each state of the inputs has results of its own.
    """
    spark = inputs[0].sparkSession
    home = f"{shared_dir(spark)}/muletrace-tables/{name}-{files.input_mark(*inputs)}"
    stored = pointers.current(spark, home)
    if stored is None:
        stored = pointers.new_version(home)
        write_parquet(build(), stored)
        pointers.publish(spark, home, stored)
    return spark.read.parquet(stored)
