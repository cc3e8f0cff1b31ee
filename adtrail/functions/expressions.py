"""Column expressions: channel tests, purchase test, labels, ratios, intervals.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Text comparisons are exact: case, white space and Unicode
form all matter, as in the source data's own reporting rules.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medium value that marks unpaid search traffic; every other non-NULL medium is paid.
ORGANIC = "organic"
# CRM closing reason meaning "successful sale", and the CRM status id of a won deal.
SALE_REASON = "Успешная продажа"
WON_STATUS = 142



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", organic: str = ORGANIC) -> Column:
    """True for a non-NULL medium other than exactly ``organic``; NULL counts as not paid."""
    m = col(medium)
    return m.isNotNull() & (m != F.lit(organic))


def is_organic(medium: str | Column = "medium", organic: str = ORGANIC) -> Column:
    """True only for a medium equal to exactly ``organic``."""
    m = col(medium)
    return m.isNotNull() & (m == F.lit(organic))


def is_purchase(reason: str | Column = "closing_reason", status: str | Column = "status_id",
                sale_reason: str = SALE_REASON, won_status: int = WON_STATUS) -> Column:
    """A lead is a purchase when its reason is the sale text or its status is won.

    NULL parts count as false, so the result is never NULL.
    """
    r, s = col(reason), col(status)
    return F.coalesce(r == F.lit(sale_reason), F.lit(False)) | F.coalesce(
        s == F.lit(won_status), F.lit(False))


def channel(medium: str | Column = "medium") -> Column:
    """'paid_channel' for paid visits, else 'organic' (a NULL medium included)."""
    return F.when(is_paid(medium), F.lit("paid_channel")).otherwise(F.lit("organic"))


def day(ts: str | Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return col(ts).cast("date")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(col(ts).cast("date"), "month")


def day_label(ts: str | Column) -> Column:
    """Day label ``dd-MM-yyyy``, e.g. 03-07-2023."""
    return F.date_format(col(ts).cast("date"), "dd-MM-yyyy")


def month_name_label(ts: str | Column) -> Column:
    """Lower-case English month name padded to nine characters, a hyphen, the year."""
    d = col(ts).cast("date")
    return F.concat(F.rpad(F.lower(F.date_format(d, "MMMM")), 9, " "),
                    F.lit("-"), F.date_format(d, "yyyy"))


def month_number_label(ts: str | Column) -> Column:
    """Month label ``MM-yyyy``, e.g. 07-2023."""
    return F.date_format(col(ts).cast("date"), "MM-yyyy")


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp, free of any time zone.

    Built from the calendar fields, so the session time zone (and its daylight
    saving shifts) cannot change durations or orderings.
    """
    c = col(ts)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)
    return whole * F.lit(1000000) + (F.extract(F.lit("SECOND"), c) * F.lit(1000000)).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zoneless timestamps)."""
    return ntz_micros(end) - ntz_micros(start)


def micros_to_interval(micros: str | Column) -> Column:
    """A day-to-second interval holding ``micros`` microseconds."""
    secs = col(micros).cast("decimal(38,0)") / F.lit(1000000)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def round_ratio(numerator: str | Column, denominator: str | Column, places: int,
                scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as a double.

    The operands are integers, and so is every step up to the last: half a unit is
    added before an exact division, so rounding happens once.  A zero or NULL
    denominator, or a NULL numerator, gives NULL rather than an error, so one
    empty group cannot fail a whole report.
    """
    num = col(numerator).cast("decimal(20,0)")
    den = F.nullif(col(denominator).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    twice = F.abs(den) * F.lit(2)
    units = F.abs(num) * F.lit(2 * scale * 10 ** places) + F.abs(den)
    rounded = ((units - F.pmod(units, twice)) / twice).cast("decimal(28,0)")
    value = (rounded / F.lit(10 ** places)).cast("double")
    return F.when(F.signum(num) * F.signum(den) < 0, -value).otherwise(value)


def rank_of(n: str | Column, q: float | Fraction) -> Column:
    """1-based rank ``ceil(q * n)`` computed exactly, without floating point."""
    frac = q if isinstance(q, Fraction) else Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    scaled = col(n).cast("decimal(38,0)") * F.lit(num) + F.lit(den - 1)
    # The remainder is an integer below ``den``, so subtracting it leaves an
    # exact multiple of ``den`` and the division below is exact.
    return ((scaled - F.pmod(scaled, F.lit(den))) / F.lit(den)).cast("long")
