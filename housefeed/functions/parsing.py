"""Column expressions that turn delivered CSV text into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so it runs inside whole-stage code generation on both
batch and streaming DataFrames.  None of them raises on bad input, whatever
the session's ANSI setting: text that does not fit gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or scientific number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  NaN, Infinity, hex and
# thousands separators are deliberately not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# English month abbreviations, January first; month names match in any case.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

SHORT_YEAR_PATTERN = r"^([0-9]{2}) ([A-Za-z]{3}) ([0-9]{2})$"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9])?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def parse_number(c: Column | str) -> Column:
    """Read text as a double when it is a decimal or scientific number.

    Surrounding spaces are ignored.  Anything else (``':'``, ``'n/a'``,
    ``'1,234.5'``, NULL) gives NULL.
    """
    text = strip_spaces(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_double(c: Column | str) -> Column:
    """A numeric column as double: what :func:`parse_number` gives, without a detour through text.

    NaN and infinite values give NULL.
    """
    number = _col(c).cast("double")
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def as_number(df: DataFrame, name: str) -> Column:
    """A column of ``df`` as double, parsed where it is text."""
    return (finite_double if isinstance(df.schema[name].dataType, T.NumericType) else parse_number)(F.col(f"`{name}`"))


def to_int32(c: Column | str) -> Column:
    """Read text as a number, truncate toward zero and keep it if it fits 32 bits.

    ``'250000.00'`` gives 250000, ``'-1'`` gives -1; junk and values outside
    the 32-bit range (``'2750000000'``) give NULL, never a wrapped value.
    """
    return parse_number(c).try_cast("int")


def cast_text(c: Column | str, type_name: str) -> Column:
    """Cast delivered text to one of the inferred column types.

    ``int`` and ``bigint`` accept only whole numbers that fit, ``double``
    accepts any decimal or scientific number; misfits become NULL.
    """
    column = _col(c)
    if type_name == "string":
        return column.cast("string")
    text = strip_spaces(column.cast("string"))
    if type_name == "int":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    if type_name == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if type_name == "double":
        return parse_number(column)
    raise ValueError(f"unsupported column type {type_name!r}")


def parse_date_short_year(c: Column | str, pivot_year: int = 69) -> Column:
    """Parse ``'dd MMM yy'`` dates such as ``'31 Mar 97'``.

    The month abbreviation matches in any case.  Two-digit years at or above
    ``pivot_year`` fall in the 1900s, the rest in the 2000s, so ``97`` is 1997
    and ``24`` is 2024.  Impossible dates (``'29 Feb 23'``) and other text
    give NULL.
    """
    text = _col(c)
    day = F.regexp_extract(text, SHORT_YEAR_PATTERN, 1)
    month_name = F.upper(F.regexp_extract(text, SHORT_YEAR_PATTERN, 2))
    two_digit_year = F.regexp_extract(text, SHORT_YEAR_PATTERN, 3).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name)
    year = F.when(two_digit_year >= pivot_year, two_digit_year + 1900).otherwise(two_digit_year + 2000)
    iso = F.format_string("%04d-%02d-%s", year, month, day)
    return F.when(text.rlike(SHORT_YEAR_PATTERN) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date_day_first(c: Column | str) -> Column:
    """Parse strict ``'dd/MM/yyyy'`` dates: ``'01/02/2024'`` is 1 February.

    Unpadded (``'1/3/2024'``), ISO and impossible dates give NULL.
    """
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def parse_date_iso(c: Column | str) -> Column:
    """Parse ``'yyyy-MM-dd'`` with an optional ``' HH:mm'`` suffix, which is dropped."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def strip_braces(c: Column | str) -> Column:
    """Delete every ``{`` and ``}`` so braced and bare transaction ids match."""
    return F.translate(_col(c), "{}", "")


def flag_to_boolean(c: Column | str) -> Column:
    """``'Y'``/``'y'`` is true, ``'N'``/``'n'`` false, anything else NULL."""
    text = _col(c)
    return F.when(text.isin("Y", "y"), F.lit(True)).when(text.isin("N", "n"), F.lit(False))


def date_key(c: Column | str) -> Column:
    """Day-first eight-character key with leading zeros, e.g. ``'01042024'``."""
    return F.date_format(_col(c), "ddMMyyyy")


def month_name(c: Column | str) -> Column:
    """English three-letter month name, e.g. ``'Apr'``."""
    return F.date_format(_col(c), "MMM")


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
