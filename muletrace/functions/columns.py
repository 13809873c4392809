"""Column builders shared by the operators.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Accepted ledger timestamp text: date, space or 'T', time, optional fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, data_type=None) -> Column:
    """Strict timestamp parse: null unless the text is a full, real date-time.

    Text columns must match ``TIMESTAMP_PATTERN``; impossible dates such as
    30 February are null because the cast itself fails.  Columns that are
    already timestamps are only normalised to ``timestamp_ntz``.
    """
    c = col(c)
    if isinstance(data_type, TimestampNTZType):
        return c
    if isinstance(data_type, TimestampType):
        return c.cast("timestamp_ntz")
    text = c.cast("string")
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def epoch_seconds(ts: str) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz`` column, independent of the session zone."""
    return F.expr(f"timestampdiff(SECOND, {EPOCH_NTZ}, `{ts}`)")


def seconds_between(earlier: str, later: str) -> Column:
    """Seconds, fractions kept, from ``earlier`` to ``later`` (both timestamp_ntz)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{earlier}`, `{later}`)") / F.lit(1e6)


def round_half_up_places(x: Column, places: int) -> Column:
    """floor(x * 10^p + 0.5) / 10^p: rounds non-negative ratios the way the SQL jobs do."""
    scale = float(10**places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def r4(x: Column) -> Column:
    return round_half_up_places(x, 4)


def round_half_even(x: Column, places: int | None) -> Column:
    """Round the scaled double to the nearest integer, halves to even (as numpy does)."""
    if places is None:
        return x
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def geo_cell(lat: str | Column, lon: str | Column) -> Column:
    """One-degree cell 'floor(lat)_floor(lon)'; null unless both are present."""
    lat, lon = col(lat), col(lon)
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.concat(F.floor(lat).cast("string"), F.lit("_"), F.floor(lon).cast("string")),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance; the asin argument is clamped to [0, 1], nulls propagate."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # greatest and least skip nulls, so a missing coordinate has to be kept apart.
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def yes_no(c: str | Column) -> Column:
    """'Y' -> 1, 'N' -> 0, anything else (case and spaces matter) null."""
    c = col(c)
    return F.when(c == "Y", F.lit(1)).when(c == "N", F.lit(0)).otherwise(F.lit(None).cast("int"))


def ordinal(c: str | Column, values: tuple[str, ...]) -> Column:
    """Position of the exact value in ``values``; null for anything else."""
    c = col(c)
    expr = F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def month_start(year_month: str | Column) -> Column:
    """First day at 00:00 of a 'YYYY-MM' month, as timestamp_ntz."""
    return F.to_timestamp_ntz(F.concat(col(year_month), F.lit("-01 00:00:00")))


def month_end(year_month: str | Column) -> Column:
    """Last day at 00:00 of a 'YYYY-MM' month, as timestamp_ntz."""
    return F.last_day(F.to_date(F.concat(col(year_month), F.lit("-01")))).cast("timestamp_ntz")
