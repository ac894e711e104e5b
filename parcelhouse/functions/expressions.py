"""Column expressions shared by the layers and reports.

All arithmetic stays in decimals so that results round exactly, half away from
zero, the way the warehouse's numeric rules require:

* ``ratio(a, b, s)`` divides with ``try_divide`` (NULL on a zero or NULL
  denominator) and rounds once to ``s`` places.
* ``rounded_mean(x, s)`` is a decimal sum divided by the count of non-NULL
  values, rounded once. ``avg`` on decimals would round to 6 places first and
  then round again.
* ``elapsed(a, b, unit)`` is the exact wall-clock difference of two zone-less
  timestamps in ``unit`` seconds, rounded to 2 places.

Everything here is a built-in JVM expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Counts become decimal(18,0) before division: the quotient then keeps at
# least 16 fractional digits, enough to round exactly for any group smaller
# than about 10^13 rows.
COUNT_DECIMAL = "decimal(18,0)"

# A time value is valid when it is exactly 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'
# (hours 00-23, minutes and seconds 00-59) and names a real calendar date;
# '' and NULL mean "no time". The shape is checked here, the calendar by a cast.
TIMESTAMP_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def hundred() -> Column:
    """The literal 100 as decimal(3,0), so multiplying by it widens a decimal by only three digits."""
    return F.lit(100).cast("decimal(3,0)")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_count_decimal(c) -> Column:
    return col_of(c).cast(COUNT_DECIMAL)


def ratio(numerator, denominator, scale: int) -> Column:
    """round(numerator / denominator, scale); NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(col_of(numerator), col_of(denominator)), scale)


def percent(part, whole, scale: int = 2) -> Column:
    """round(part * 100 / whole, scale) for integer counts."""
    return ratio(as_count_decimal(part) * hundred(), as_count_decimal(whole), scale)


def exact_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """round(numerator / denominator, scale) for two integer-valued columns, exactly, at any magnitude.

    Decimal division keeps only 6 fractional digits once both operands are wide,
    which can round a result the wrong way. Here the quotient is computed with
    integral division: ``sign * ((2|a| * 10^s + |b|) div 2|b|) / 10^s``.
    ``numerator`` and ``denominator`` are SQL expressions over columns of the
    DataFrame (for example ``"sum_cents * 100"``). The rounded result times
    10^scale must fit in a long, which percentages always do.
    """
    m = 10**scale
    a = f"cast(({numerator}) as decimal(38,0))"
    b = f"cast(({denominator}) as decimal(38,0))"
    magnitude = f"((abs({a}) * {2 * m} + abs({b})) div (abs({b}) * 2))"
    negative = f"(({a} < 0) <> ({b} < 0) and {a} <> 0)"
    signed = f"(case when {negative} then -{magnitude} else {magnitude} end)"
    return F.expr(
        f"cast(case when {b} = 0 then null else cast({signed} as decimal(38,0)) / {m} end as decimal(38,{scale}))"
    )


def cents(c) -> Column:
    """A money amount with 2 decimal places as its integer number of cents."""
    return (col_of(c) * hundred()).cast("decimal(38,0)")


def rounded_mean(c, scale: int) -> Column:
    """Mean of the non-NULL decimal values of ``c``, rounded once; NULL when there are none."""
    x = col_of(c)
    return ratio(F.sum(x), as_count_decimal(F.count(x)), scale)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as bigint."""
    return F.count_if(condition).cast("bigint")


def share_of_total(c, scale: int = 2) -> Column:
    """round(c * 100 / sum(c) over all rows, scale).

    Used on already grouped rows only: the window has no partition key, so the
    grouped result (a handful of statuses, segments or categories) is gathered
    into one partition.
    """
    x = col_of(c)
    return ratio(as_count_decimal(x) * hundred(), as_count_decimal(F.sum(x).over(Window.partitionBy())), scale)


def elapsed(start, end, unit_seconds: int) -> Column:
    """(end - start) in units of ``unit_seconds``, rounded to 2 places; NULL if either end is NULL.

    Subtracting two timestamp_ntz values gives a day-time interval whose decimal
    cast is its length in seconds, independent of the session time zone.
    """
    seconds = (col_of(end) - col_of(start)).cast("decimal(18,6)")
    return ratio(seconds, F.lit(unit_seconds).cast("decimal(10,0)"), 2).cast("decimal(12,2)")


def timestamp_text_is_valid(c) -> Column:
    """True when the text is NULL, '' or a well-formed, real 'yyyy-MM-dd[ HH:mm:ss]' time."""
    x = col_of(c)
    well_formed = x.rlike(TIMESTAMP_TEXT_SHAPE) & x.try_cast("timestamp_ntz").isNotNull()
    return x.isNull() | (x == "") | F.coalesce(well_formed, F.lit(False))


def parse_timestamp_text(c, what: str) -> Column:
    """Parse time text to timestamp_ntz: NULL and '' give NULL, anything malformed fails the job.

    The calendar check uses ``try_cast``, so an impossible date such as
    '2018-02-30 00:00:00' fails the job whether or not the session runs in ANSI
    mode. ``what`` names the column in the error raised for malformed text.
    """
    x = col_of(c)
    parsed = x.try_cast("timestamp_ntz")
    return (
        F.when(x.isNull() | (x == ""), F.lit(None).cast("timestamp_ntz"))
        .when(x.rlike(TIMESTAMP_TEXT_SHAPE) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed time in {what}: "), x)).cast("timestamp_ntz"))
    )


def month_text(date_col) -> Column:
    """'yyyy-MM' of a date; NULL for a NULL date."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def delivered(status_col="delivery_status") -> Column:
    return col_of(status_col).isin("On Time", "Late")
