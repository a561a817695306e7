"""Column expressions that turn the sources' text values into numbers.

All are built-in Spark expressions (no Python per row), so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, ASCII digits, optional fraction.
PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
#: Only ASCII digits.
DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text trimmed of spaces and read as a plain decimal number, else NULL (never an error)."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def plain_number(c) -> Column:
    """The number in a text that :func:`all_plain_numbers` has passed, read without a second match."""
    return F.trim(_col(c)).try_cast("double")


def all_plain_numbers(columns: list[str]) -> Column:
    """Whether :func:`parse_number` reads every one of the columns, none of which is NULL; one match for all.

    A value that holds the separator itself makes one number too many, so it cannot pass.
    """
    number = PLAIN_NUMBER.removeprefix(r"\A").removesuffix(r"\z")
    joined = F.concat_ws("|", *[F.trim(F.col(c)) for c in columns])
    return joined.rlike(rf"\A{number}(\|{number}){{{len(columns) - 1}}}\z")


def code_value(c, max_code: int) -> Column:
    """The integer code of a text value when it is only digits within ``0..max_code``, else NULL."""
    trimmed = F.trim(_col(c))
    value = trimmed.try_cast("int")
    return F.when(trimmed.rlike(DIGITS_ONLY) & value.between(0, max_code), value)


def is_valid_code(c, max_code: int) -> Column:
    """Whether a value is a valid result code; NULL for a NULL value."""
    return F.when(_col(c).isNotNull(), code_value(c, max_code).isNotNull())


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def hours_between(later, earlier) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)
