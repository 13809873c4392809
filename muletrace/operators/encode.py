"""Encodings and derived columns that turn the master table into model inputs.

Everything is a column expression (``when`` chains, map literals, date
arithmetic) applied in one ``withColumns`` per step, so wide tables keep a
short plan and the work stays inside generated code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muletrace.config import CHANNEL_GROUP_RISK, CHANNEL_GROUPS, ORDINAL_CODES
from muletrace.functions.columns import ordinal, yes_no

ACCT = "account_id"

# Dates turned into ages, and the skewed amounts that are log-scaled, in the
# single-model preparation.
AGE_DATE_COLUMNS = (
    "account_opening_date",
    "last_mobile_update_date",
    "last_kyc_date",
    "date_of_birth",
    "relationship_start_date",
    "last_transaction_date",
)
LOG_COLUMNS = (
    "credit_debit_ratio",
    "ka_sum",
    "quarterly_avg_balance",
    "median_transaction_amount",
    "monthly_avg_balance",
    "avg_balance",
    "std_transaction_amount",
    "avg_transaction_amount",
    "max_transaction_amount",
    "max_credit_amount",
    "max_debit_amount",
    "total_transaction_amount",
    "total_credit_amount",
    "total_debit_amount",
)
# Y/N flags encoded in the single-model preparation (passport_available is not among them).
RECIPE_B_YES_NO = (
    "nomination_flag",
    "cheque_allowed",
    "cheque_availed",
    "kyc_compliant",
    "rural_branch",
    "pan_available",
    "mobile_banking_flag",
    "internet_banking_flag",
    "atm_card_flag",
    "demat_flag",
    "credit_card_flag",
    "fastag_flag",
    "joint_account_flag",
    "nri_flag",
)


def encode_yes_no(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: yes_no(c) for c in cols if c in df.columns})


def encode_tristate(c: str | Column) -> Column:
    """Y -> 1, N -> 0, anything else (including missing) -> -1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "Y", F.lit(1)).when(c == "N", F.lit(0)).otherwise(F.lit(-1))


def encode_ordinal(df: DataFrame, maps: dict[str, tuple[str, ...]] = ORDINAL_CODES) -> DataFrame:
    return df.withColumns({c: ordinal(c, values) for c, values in maps.items() if c in df.columns})


def channel_group(c: str | Column) -> Column:
    """Group name of a channel code: exact match, 'NO_TXN' is no_txn, anything else other."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = list(chain.from_iterable((F.lit(code), F.lit(group)) for group, codes in CHANNEL_GROUPS.items() for code in codes))
    mapping = F.create_map(*pairs)
    return F.when(c == "NO_TXN", F.lit("no_txn")).otherwise(F.coalesce(F.try_element_at(mapping, c), F.lit("other")))


def channel_risk(c: str | Column) -> Column:
    risk = F.create_map(*chain.from_iterable((F.lit(g), F.lit(r)) for g, r in CHANNEL_GROUP_RISK.items()))
    return F.element_at(risk, channel_group(c)).cast("int")


def channel_risk_encoding(most: DataFrame, least: DataFrame) -> DataFrame:
    """Risk code of each account's most and least common channel (missing -> NO_TXN)."""
    j = most.select(ACCT, "most_common_channel").join(least.select(ACCT, "least_common_channel"), ACCT, "full")
    return j.select(
        ACCT,
        channel_risk(F.coalesce("most_common_channel", F.lit("NO_TXN"))).alias("most_common_channel_group"),
        channel_risk(F.coalesce("least_common_channel", F.lit("NO_TXN"))).alias("least_common_channel_group"),
    )


def atm_type_flags(df: DataFrame, col: str = "atm_deposit_types") -> DataFrame:
    """Use flags for deposit machines from the joined list of deposit codes.

    Whole-value rewrites first ('CRM,CDM' -> 'CDM,CRM', 'REC' -> 'CRM'), then
    case-sensitive substring tests, so 'CDM,REC' does not count as CRM use.
    """
    v = F.coalesce(F.col(col), F.lit("NO_ATM"))
    v = F.when(v == "CRM,CDM", F.lit("CDM,CRM")).when(v == "REC", F.lit("CRM")).otherwise(v)
    out = df.withColumn(col, v)
    cdm = F.col(col).contains("CDM").cast("int")
    crm = F.col(col).contains("CRM").cast("int")
    return out.withColumns(
        {
            "uses_cdm": cdm,
            "uses_crm": crm,
            "uses_both_atm": (cdm * crm).cast("int"),
            "no_atm_deposit": (F.col(col) == "NO_ATM").cast("int"),
        }
    )


def normalise_mcc(c: str | Column) -> Column:
    """MCC text such as '9384.0' -> '9384'; anything that is not a number -> 'NO_TXN'."""
    c = F.col(c) if isinstance(c, str) else c
    num = F.trim(c.cast("string")).try_cast("double")
    ok = num.isNotNull() & ~F.isnan(num)
    return F.when(ok, num.cast("long").cast("string")).otherwise(F.lit("NO_TXN"))


def mcc_to_int(c: str | Column) -> Column:
    """Normalised MCC as an integer, 'NO_TXN' -> -1."""
    return F.coalesce(normalise_mcc(c).try_cast("long"), F.lit(-1)).cast("int")


def date_ages(df: DataFrame, cols, as_of: str = "2025-01-01", keep: bool = False) -> DataFrame:
    """``<col>_days`` = days from the date to ``as_of`` (null when the date is null or unparseable)."""
    ref = F.lit(as_of).cast("date")
    present = [c for c in cols if c in df.columns]
    out = df.withColumns({f"{c}_days": F.datediff(ref, F.col(c).cast("string").try_cast("date")) for c in present})
    return out if keep else out.drop(*present)


def log_magnitude(df: DataFrame, cols) -> DataFrame:
    """log1p(|x|) with nulls as 0."""
    return df.withColumns({c: F.log1p(F.abs(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))) for c in cols if c in df.columns})


def relationship_tenure_days(opening: str = "account_opening_date", start: str = "relationship_start_date") -> Column:
    return F.coalesce(F.datediff(F.col(opening), F.col(start)), F.lit(0))


def align_columns(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Order columns as in training; add missing ones as 0 and drop extras."""
    have = set(df.columns)
    return df.select(*keep, *[F.col(c) if c in have else F.lit(0).alias(c) for c in columns])


def learned_category_codes(df: DataFrame, train_ids: DataFrame, cols: list[str], unknown: str = "Unknown") -> DataFrame:
    """Ordinal codes learned from the rows of ``train_ids`` and applied to every row.

    Nulls become ``unknown`` first.  Each column's distinct training values,
    sorted by code point (Spark compares strings by UTF-8 bytes, which is
    code-point order), get 0, 1, 2, ...; values never seen in training get -1.
    The vocabulary is one small table of (column, value, code) built with a
    grouped distinct, so no value list passes through the driver.
    """
    filled = df.select(ACCT, *[F.coalesce(F.col(c).cast("string"), F.lit(unknown)).alias(c) for c in cols])
    train = filled.join(train_ids.select(ACCT), ACCT, "left_semi")
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.*").distinct()
    from pyspark.sql import Window

    vocab = stacked.withColumn(
        "code", (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int")
    )
    out = filled
    for c in cols:
        v = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(v, c, "left")
    return out.select(ACCT, *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("int").alias(f"{c}_code") for c in cols])
