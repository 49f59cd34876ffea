"""Column expressions that read the text of spreadsheet cells.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 'MM/DD/YYYY - MM/DD/YYYY' date range, white space allowed around the hyphen.
# The group is its start date.
DATE_RANGE_PATTERN = r"(\d{2}/\d{2}/\d{4})\s*-\s*\d{2}/\d{2}/\d{4}"
# Two year-month pairs around 'vs', as workbook file names carry them.
FILE_MONTHS_PATTERN = r"(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})"

# Decimal in which doubles are rounded.
EXACT = "decimal(38,10)"
# White space trimmed around cell text: blank, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# Characters a plain number may use; the decimal cast then checks their order.
NUMBER_CHARS = "0123456789+-.eE"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def number_or_null(text: Column) -> Column:
    """The double nearest to the number that a cell spells after trimming; null for anything else.

    A number has an optional sign, digits, and an optional fraction and exponent.
    Only their characters may appear, and the cast accepts them in that order alone.
    """
    t = strip_ws(text)
    only_number_chars = F.length(F.translate(t, NUMBER_CHARS, "")) == 0
    return F.when(only_number_chars & (F.length(t) > 0), t.try_cast("double"))


def number_or_zero(text: Column) -> Column:
    """As `number_or_null`, with blank, junk and null cells read as 0."""
    return F.coalesce(number_or_null(text), F.lit(0.0))


def exact_sum(col: Column) -> Column:
    """The sum of doubles, free of rounding for amounts with up to six decimals.

    Such amounts are added as whole millionths, so their order doesn't matter; longer
    or very large numbers are added as they are.
    """
    millionths = F.rint(col * 1e6)
    whole = (F.abs(col) < 1e8) & (millionths / 1e6 == col)
    rest = F.sum(F.when(whole, 0.0).otherwise(col))
    return F.sum(F.when(whole, millionths.cast("long")).otherwise(F.lit(0))).cast("double") / 1e6 + rest


def month_start(year: Column, month: Column) -> Column:
    """First day of a month given as digit strings; null when the month is not 01-12."""
    m = month.cast("int")
    return F.when(
        (m >= 1) & (m <= 12),
        F.make_date(year.cast("int"), m, F.lit(1)),
    )


def date_range_period(text: Column) -> Column:
    """Start month of the first date range found anywhere in `text`, or null.

    No part of it is conditional, so Spark searches each value once, although month and year both need the start date.
    """
    start = F.regexp_extract(text, DATE_RANGE_PATTERN, 1)
    return F.concat(F.substring(start, 7, 4), F.lit("-"), F.substring(start, 1, 2), F.lit("-01")).try_cast("date")


def date_range_periods(text: Column) -> Column:
    """Start months of every date range found in `text` (array, invalid months dropped)."""
    starts = F.regexp_extract_all(text, F.lit(DATE_RANGE_PATTERN), F.lit(1))
    months = F.transform(
        starts,
        lambda s: month_start(F.substring(s, 7, 4), F.substring(s, 1, 2)),
    )
    return F.filter(months, lambda d: d.isNotNull())


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or either side is null."""
    return F.when(den != 0, num / den)


def round_half_even(col: Column, scale: int, to: str) -> Column:
    """Round the shortest decimal form of a double half to even, as a decimal type."""
    return F.bround(col.cast(EXACT), scale).cast(to)


def round_half_up(col: Column, scale: int) -> Column:
    """Round a double half away from zero to `scale` places (null stays null)."""
    return F.round(col.cast(EXACT), scale).cast("double")
