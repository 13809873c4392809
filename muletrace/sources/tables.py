"""Readers for the bank tables and for predictions files.

Tables are Parquet: one file, a glob, or a folder tree of delivery batches.
Readers check required columns against the file footers before any row is
read, and select only the columns a job asks for so Catalyst can prune the
scan down to them.
"""

from __future__ import annotations

import glob as globlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muletrace.functions.columns import nan_to_null

# Columns each input must carry.  Other columns are optional.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "bank_txns": (
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "amount",
        "txn_type",
        "channel",
        "mcc_code",
        "counterparty_id",
    ),
    "txn_details": (
        "transaction_id",
        "latitude",
        "longitude",
        "ip_address",
        "balance_after_transaction",
        "part_transaction_type",
        "atm_deposit_channel_code",
        "transaction_sub_type",
    ),
    "bank_accounts": ("account_id",),
    "account_schemes": ("account_id", "scheme_code"),
    "branches": ("branch_code",),
    "account_holders": ("customer_id", "account_id"),
    "holders": ("customer_id",),
    "holder_profiles": ("customer_id",),
    "holder_products": ("customer_id",),
    "mule_labels": ("account_id", "is_mule"),
    "scoring_accounts": ("account_id",),
    "mule_scores": ("account_id", "is_mule"),
}


#: The ledger as it is delivered today; the batch number is the name of a batch's folder.
LEDGER_SCHEMA = (
    "transaction_id string, account_id string, transaction_timestamp string, amount double, txn_type string, "
    "channel string, mcc_code bigint, counterparty_id string, batch_no bigint"
)


class MissingInputError(FileNotFoundError):
    """No file matched an input path."""


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


def _matches(path: str) -> bool:
    if "://" in path and not path.startswith("file:"):
        return True  # remote stores are checked by Spark itself
    local = path[len("file:") :] if path.startswith("file:") else path
    if any(ch in local for ch in "*?["):
        return bool(globlib.glob(local, recursive=True))
    return os.path.exists(local)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a file ``name.parquet`` or a folder ``name``."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if _matches(single) or "://" in base_dir:
        return single
    return os.path.join(base_dir, name)


def read_batches(
    spark: SparkSession,
    path: str,
    required: tuple[str, ...] = (),
    columns: list[str] | None = None,
    merge_schema: bool = True,
) -> DataFrame:
    """Read a Parquet file, glob or folder tree of batches as one table.

    Fails when nothing matches or when a required column is absent; the
    column check uses only the merged footer schema, so no row is read.
    File schemas are merged by name, so batches that gained a column later
    still read as one table.
    """
    if not _matches(path):
        raise MissingInputError(f"no input matches {path!r}")
    local = path[len("file:") :] if path.startswith("file:") else path
    # Merging footers is a job of its own; a single file has only one schema.
    many = os.path.isdir(local) or any(ch in local for ch in "*?[") or "://" in path
    reader = spark.read.option("mergeSchema", str(merge_schema and many).lower())
    if os.path.isdir(local):
        # A looked-up tree gives no partition columns, so folders named key=value are left to Spark's discovery.
        keyed = any("=" in name for name in os.listdir(local))
        reader = reader.option("recursiveFileLookup", str(not keyed).lower()).option("pathGlobFilter", "*.parquet")
    df = reader.parquet(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{path!r} lacks required column(s) {missing}")
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    return df


def read_evolving(spark: SparkSession, path: str, schema: str = LEDGER_SCHEMA, others: bool = False) -> DataFrame:
    """Read a delivery of one folder per batch (``key=value``) whose files gained or lost columns over time.

    Columns, their order and their types are those of ``schema``, whatever file is
    read first; a column that a file lacks is null for its rows, and a column named
    like the folders' key has the value in the folder's name.  No footer is read before the
    scan, so a delivery of many files starts at once.  With ``others``, the footers of all
    files are merged, and columns that ``schema`` does not name follow in the order of
    their names.  Every call lists the folders anew.  Fails if there is no file.
    """
    fields = StructType.fromDDL(schema).fields
    if others:
        known = {f.name for f in fields}
        found = read_batches(spark, path).schema.fields
        fields += sorted((f for f in found if f.name not in known), key=lambda f: f.name)
    if not _matches(path):
        raise MissingInputError(f"no input matches {path!r}")
    rows = spark.read.schema(StructType(fields)).option("pathGlobFilter", "*.parquet").parquet(path)
    if not rows.inputFiles():
        raise MissingInputError(f"no Parquet file in {path!r}")
    return rows.select(*[f.name for f in fields])


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the bank tables from ``base_dir`` and check its required columns."""
    return read_batches(spark, table_path(base_dir, name), REQUIRED_COLUMNS.get(name, ()), columns)


def normalise_prediction_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case the headers; require ``account_id`` and ``is_mule``; clean the score.

    The score becomes a double where NaN and text that is not a number are null.
    """
    renamed = df.toDF(*[c.strip().lower() for c in df.columns])
    missing = [c for c in ("account_id", "is_mule") if c not in renamed.columns]
    if missing:
        raise MissingColumnError(
            f"predictions need columns account_id and is_mule; missing {missing} (found {df.columns})"
        )
    score = F.col("is_mule")
    dtype = dict(renamed.dtypes)["is_mule"]
    if dtype == "string":
        score = F.trim(score).try_cast("double")
    else:
        score = score.cast("double")
    return renamed.select(F.col("account_id").cast("string").alias("account_id"), nan_to_null(score).alias("is_mule"))


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upstream mule scores; headers are normalised before they are checked."""
    return normalise_prediction_columns(read_batches(spark, table_path(base_dir, "mule_scores")))


def read_predictions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a predictions file (CSV with a header, or Parquet) and validate it."""
    if not _matches(path):
        raise MissingInputError(f"no input matches {path!r}")
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        raw = spark.read.parquet(path)
    return normalise_prediction_columns(raw)
