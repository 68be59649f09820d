"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MINUTES_PER_DAY = 1440

# Measures carried by the sample table, in the order of its schema.
MEASURE_COLUMNS = ["bbi", "beatsPerMinute", "stressLevel", "steps",
                   "totalSteps", "zeroCrossingCount", "spo2"]

# Fields of an export file that hold numbers: the timestamp and the measures
# the daily and sleep jobs use.
NUMERIC_EXPORT_FIELDS = ["unixTimestampInMs", "bbi", "beatsPerMinute",
                         "stressLevel", "steps", "totalSteps",
                         "zeroCrossingCount"]

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_or_null(name: str, existing: list[str], dtype: str = "double") -> Column:
    """The column if the frame has it, else a typed NULL of that name."""
    if name in existing:
        return F.col(name)
    return F.lit(None).cast(dtype).alias(name)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """NaN and +/-Infinity become NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def trim_blank(text: Column) -> Column:
    """Text without outer white space: spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def lenient_number(text: Column) -> Column:
    """Parse trimmed text as a finite double; anything else is NULL.

    Only plain decimal notation is accepted (``812``, ``-3.5``,
    ``1.710460823049e+12``); words such as ``NaN`` or ``Infinity`` are not
    numbers here.
    """
    t = trim_blank(text)
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return finite_or_null(parsed)


def sum0(c: Column | str) -> Column:
    """Sum that is 0, not NULL, when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def epoch_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of session zone."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def epoch_hour(ms: Column) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``unit_ms``."""
    return (F.floor(ms / unit_ms) * unit_ms).cast("long")


def epoch_ntz(ms: Column) -> Column:
    """Wall clock of the UTC instant as TIMESTAMP_NTZ (no session zone)."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(ms / 1000).cast("decimal(20,3)"))


def type_key(data_type: Column) -> Column:
    """Storage key of a data type: each run of non-alphanumerics becomes ``_``."""
    return F.regexp_replace(data_type, "[^A-Za-z0-9]+", "_")


def make_name(name: Column) -> Column:
    """Syntactically valid column name, as R's ``make.names`` builds it.

    Characters other than ASCII letters, digits, ``.`` and ``_`` become ``.``;
    an ``X`` is prefixed to an empty name or one starting with a digit, an
    underscore, or a dot followed by a digit.
    """
    cleaned = F.regexp_replace(name, "[^A-Za-z0-9._]", ".")
    needs_prefix = (cleaned == "") | cleaned.rlike(r"^([0-9_]|\.[0-9])")
    return F.when(needs_prefix, F.concat(F.lit("X"), cleaned)).otherwise(cleaned)
