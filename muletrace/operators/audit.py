"""Data-quality audits of the raw tables: shapes, nulls, keys, joins, types and samples.

Every audit is one or a few grouped aggregates; per-column measures of a
table are taken in a single pass (one ``agg`` with a measure per column) and
turned into rows afterwards with ``stack``-like explodes of the one-row result,
so the audit cost does not grow with the number of columns times the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from muletrace.functions.columns import parse_timestamp

ACCT = "account_id"
CUST = "customer_id"

# A decimal number after trimming: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _rows_from_struct_array(one_row: DataFrame, items: list[F.Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def batch_shape(table: str, df: DataFrame) -> DataFrame:
    """Rows per ``batch_no`` of one table, with the table's column count."""
    return df.groupBy("batch_no").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "batch_no", "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def null_profile(table: str, df: DataFrame) -> DataFrame:
    """Null count and share of every column of one table, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    items = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            F.col("_rows").alias("row_count"),
            F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows").cast("double")).alias("null_frac"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _rows_from_struct_array(agg, items)


def distinct_counts(table: str, df: DataFrame) -> DataFrame:
    """Exact distinct non-null values of every column of one table.

    Each column is counted by itself, so its scan reads that column only; several
    distinct counts in one aggregate would copy every row once per column.
    """
    counts = [
        df.agg(F.count_distinct(F.col(f"`{c}`")).alias("distinct_count"))
        .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "distinct_count")
        for c in df.columns
    ]
    return reduce(DataFrame.unionByName, counts)


def key_audit(key_name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Total rows, distinct non-null keys and surplus rows of one key."""
    # count(DISTINCT a, b) skips rows where any key column is null.
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(*[F.col(c) for c in cols]).alias("unique_keys"))
    return agg.select(
        F.lit(key_name).alias("key_name"),
        "total_rows",
        "unique_keys",
        (F.col("total_rows") - F.col("unique_keys")).alias("duplicates"),
    )


def value_counts(tx: DataFrame, cols: tuple[str, ...] = ("channel", "txn_type")) -> DataFrame:
    """Rows per distinct combination as stored (null a value of its own), most frequent first."""
    g = tx.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    # The total is a one-row aggregate joined to every combination.
    total = tx.agg(F.count(F.lit(1)).alias("_total"))
    return (
        g.crossJoin(total)
        .select(*cols, "n", (F.col("n") / F.col("_total")).alias("share"))
        .orderBy(F.desc("n"), *[F.asc_nulls_last(c) for c in cols])
    )


def join_coverage(name: str, left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows, left rows with a partner, and output rows of ``left LEFT JOIN right``.

    Both sides are reduced to their keys with the number of rows first, so a
    frequent key is one row in the join; null keys never match.
    """
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    keys = right.filter(nonnull).groupBy(*on).agg(F.count(F.lit(1)).alias("_mult"))
    j = left.groupBy(*on).agg(F.count("*").alias("_rows")).join(keys, on, "left")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return j.agg(
        total(F.col("_rows")).alias("left_rows"),
        total(F.when(F.col("_mult").isNotNull(), F.col("_rows"))).alias("matched"),
        total(F.col("_rows") * F.coalesce("_mult", F.lit(1))).alias("output_rows"),
    ).select(
        F.lit(name).alias("join_name"),
        "left_rows",
        "matched",
        (F.col("left_rows") - F.col("matched")).alias("unmatched"),
        F.col("output_rows").cast("long").alias("output_rows"),
    )


def train_test_overlap(labels: DataFrame, scoring: DataFrame, accounts: DataFrame) -> DataFrame:
    lab = labels.select(ACCT, F.col("is_mule").cast("int").alias("is_mule"))
    overlap = lab.join(scoring.select(ACCT).distinct(), ACCT, "left_semi").withColumn("issue", F.lit("train_test_overlap"))
    orphan = lab.join(accounts.select(ACCT).distinct(), ACCT, "left_anti").withColumn(
        "issue", F.lit("label_without_account")
    )
    return overlap.unionByName(orphan).dropDuplicates([ACCT, "issue"]).select(ACCT, "issue", "is_mule")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null and distinct counts, and numeric summaries of every column, in one pass."""
    fields = df.schema.fields
    measures = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        measures += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
        if isinstance(f.dataType, NumericType):
            x = c.cast("double")
            measures += [F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}"), F.avg(x).alias(f"_avg{i}"),
                         F.stddev_samp(x).alias(f"_std{i}")]
    agg = df.agg(*measures)
    none = F.lit(None).cast("double")
    items = []
    for i, f in enumerate(fields):
        num = isinstance(f.dataType, NumericType)
        items.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_d{i}").alias("distinct_values"),
                (F.col(f"_min{i}") if num else none).alias("min_value"),
                (F.col(f"_max{i}") if num else none).alias("max_value"),
                (F.col(f"_avg{i}") if num else none).alias("mean_value"),
                (F.col(f"_std{i}") if num else none).alias("std_value"),
            )
        )
    return _rows_from_struct_array(agg, items)


def mixed_type_columns(table: str, df: DataFrame) -> DataFrame:
    """String columns holding both numeric and non-numeric values.

    The table is unpivoted to (column, value) once; non-numeric values are
    reduced to their distinct set per column before being listed, so the list
    is as long as the column's distinct words, not its rows.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not cols:
        return None
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull())
    long = long.withColumn("is_num", F.trim("value").rlike(NUMBER_PATTERN))
    per_value = long.groupBy("column_name", "value", "is_num").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("is_num"), F.col("n")).otherwise(0)).alias("numeric_count"),
        F.sum(F.when(~F.col("is_num"), F.col("n")).otherwise(0)).alias("text_count"),
    ).filter((F.col("numeric_count") > 0) & (F.col("text_count") > 0))
    # Words are listed only for the columns that qualify.
    words = per_value.filter(~F.col("is_num")).join(counts.select("column_name"), "column_name", "left_semi")
    g = counts.join(
        words.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("_words")), "column_name"
    )
    return g.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("numeric_count").cast("long").alias("numeric_count"),
        F.col("text_count").cast("long").alias("text_count"),
        F.array_join("_words", "|").alias("text_values"),
    )


def label_balance(labels: DataFrame, accounts: DataFrame) -> DataFrame:
    fam = F.coalesce(F.col("product_family"), F.lit("UNKNOWN"))
    j = labels.select(ACCT, "is_mule").join(accounts.select(ACCT, "product_family"), ACCT, "left")
    rows = j.groupBy(fam.alias("product_family")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_mule") == 1).alias("mules")
    )
    # The overall row is the sum of the per-family rows (a handful of rows).
    overall = rows.agg(F.sum("rows").alias("rows"), F.sum("mules").alias("mules")).select(
        F.lit("ALL").alias("product_family"), F.col("rows").cast("long"), F.col("mules").cast("long")
    )
    return overall.unionByName(rows).withColumn("mule_rate", F.col("mules") / F.col("rows")).filter(F.col("rows") > 0)


def branch_mule_rates(labels: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    j = (
        labels.select(ACCT, "is_mule")
        .join(accounts.select(ACCT, "branch_code"), ACCT, "left")
        .join(branches.select("branch_code", "branch_state", "branch_type"), "branch_code", "left")
    )
    state = F.coalesce(F.col("branch_state"), F.lit("UNKNOWN"))
    btype = F.coalesce(F.lower(F.trim(F.col("branch_type"))), F.lit("UNKNOWN"))
    g = j.groupBy(state.alias("branch_state"), btype.alias("branch_type")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("is_mule") == 1).alias("mules")
    )
    return g.withColumn("mule_rate", F.col("mules") / F.col("accounts")).orderBy(
        F.desc("mule_rate"), "branch_state", "branch_type"
    )


def sample_rows(tx: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the row's content.

    The sort key depends only on the row and the seed, so the same rows come
    back whatever the partitioning or file order; full ties are broken by the
    row itself.  ``orderBy(...).limit(n)`` runs as a distributed top-k: each
    task keeps its own best ``n`` rows, and only those are merged.
    """
    cols = tx.columns
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])
    return tx.withColumn("_k", key).orderBy("_k", *[F.asc_nulls_first(f"`{c}`") for c in cols]).limit(n).drop("_k")


def preview(tx: DataFrame, n: int = 5, tail: bool = False, order: str = "transaction_id") -> DataFrame:
    """The first ``n`` rows in ascending ``order``, or the last ``n`` in that same order.

    A distributed top-k: each task keeps its own ``n`` rows, and only those are merged.
    """
    keys = [order, *[c for c in tx.columns if c != order]]
    return tx.orderBy(*keys, ascending=not tail).limit(n).orderBy(*keys)


def ledger_quality_report(tx: DataFrame, details: DataFrame) -> DataFrame:
    """One-row audit of the ledger and its extension."""
    ts = parse_timestamp("transaction_timestamp", tx.schema["transaction_timestamp"].dataType)
    ids_ok = F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull()
    base = tx.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_distinct("transaction_id").alias("distinct_txn_ids"),
        F.count_if(F.col("account_id").isNull()).alias("missing_account"),
        F.count_if(ids_ok & ts.isNull()).alias("bad_timestamp"),
        F.count_if(ids_ok & ts.isNotNull()).alias("clean_rows"),
        F.count_distinct("account_id").alias("accounts"),
    )
    detail_ids = details.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_k"))
    ledger_ids = tx.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_m"))
    both = ledger_ids.join(detail_ids, "transaction_id", "full")
    cover = both.agg(
        F.sum(F.coalesce("_k", F.lit(0))).alias("detail_rows"),
        F.sum(F.when(F.col("_k").isNotNull(), F.col("_m")).otherwise(0)).alias("matched_rows"),
        F.sum(F.when(F.col("_m").isNull(), F.col("_k")).otherwise(0)).alias("orphan_details"),
    )
    # Both sides are single-row aggregates.
    return base.crossJoin(cover).select(
        "ledger_rows",
        "distinct_txn_ids",
        (F.col("ledger_rows") - F.col("distinct_txn_ids")).alias("duplicate_rows"),
        "missing_account",
        "bad_timestamp",
        "clean_rows",
        F.col("detail_rows").cast("long"),
        F.col("matched_rows").cast("long"),
        (F.col("ledger_rows") - F.col("matched_rows")).cast("long").alias("unmatched_rows"),
        F.col("orphan_details").cast("long"),
        "accounts",
    )


def orphan_details(tx: DataFrame, details: DataFrame) -> DataFrame:
    return details.join(tx.select("transaction_id"), "transaction_id", "left_anti")
