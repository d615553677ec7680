"""Column expressions: cleaning, safe casts and row-level flags.

Everything here maps a ``Column`` to a ``Column`` with built-in Spark
expressions, so it runs inside whole-stage code generation and never leaves
the JVM.  Nothing needs a session.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters stripped from both ends of every text value: the ASCII space,
# no-break space, Ogham space mark, en quad to hair space (U+2000-U+200A),
# narrow no-break space, medium mathematical space and ideographic space.
# Tabs are deliberately not in the set.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Accepted timestamp text, once trimmed and with '/' read as '-':
# YYYY-MM-DD, optionally followed by [ T]HH:MM[:SS[.fraction]] and a zone
# offset that is ignored.
TIMESTAMP_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)

# Accepted date text for campaign bounds, once trimmed and with '/' read as '-'.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _one_byte(col: Column) -> Column:
    """Whether a text holds only one-byte (ASCII) characters."""
    return F.octet_length(col) == F.char_length(col)


def clean(c: ColumnOrName) -> Column:
    """Strip the outer Unicode spaces; case and inner characters are kept.

    Trimming a set of characters costs far more than trimming the ASCII space,
    the only one of them that a text of one-byte characters can hold.
    """
    col = _col(c)
    return F.when(_one_byte(col), F.trim(col)).otherwise(F.btrim(col, F.lit(UNICODE_SPACES)))


def lower_clean(c: ColumnOrName) -> Column:
    """Trim, then lower-case (categories, statuses, channels)."""
    return F.lower(clean(c))


def upper_clean(c: ColumnOrName) -> Column:
    """Trim, then upper-case (gender, currency)."""
    return F.upper(clean(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """An empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def fill_default(c: ColumnOrName, default: str) -> Column:
    """Empty or NULL becomes ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def map_domain(c: ColumnOrName, allowed: Iterable[str], fallback: str) -> Column:
    """Keep values of an allowed list; anything else, NULL included, becomes ``fallback``."""
    col = _col(c)
    return F.when(col.isin(list(allowed)), col).otherwise(F.lit(fallback))


def in_domain(c: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Whether the value is in the list; NULL stays NULL."""
    return _col(c).isin(list(allowed))


def as_of_literal(as_of: str) -> Column:
    """The run's clock as a ``timestamp_ntz`` literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def safe_timestamp(c: ColumnOrName) -> Column:
    """Text to ``timestamp_ntz``; anything outside the accepted shape is NULL.

    Impossible dates such as month 13 or 0000-00-00 also give NULL, because
    the final conversion is a ``try_cast``.
    """
    text = F.replace(clean(c), F.lit("/"), F.lit("-"))
    # in text of that shape, the time ends where a zone begins
    time = F.substring(text, 12, 2**31 - 1)
    for zone in "Z+-":
        time = F.substring_index(time, zone, 1)
    local = F.concat(F.substring(text, 1, 11), time)
    # the shape lets a final line break pass; a Unicode one isn't part of a time
    return F.when(_one_byte(text) & text.rlike(TIMESTAMP_SHAPE), local.try_cast("timestamp_ntz"))


def safe_date_from_timestamp(c: ColumnOrName) -> Column:
    """Text parsed as :func:`safe_timestamp`, keeping its date."""
    return safe_timestamp(c).cast("date")


def safe_date(c: ColumnOrName) -> Column:
    """Plain ``YYYY-MM-DD`` (or ``YYYY/MM/DD``) text to a date, else NULL."""
    text = F.replace(clean(c), F.lit("/"), F.lit("-"))
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def safe_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text (exponent allowed) to money, rounded half away from zero.

    Tabs around a number do no harm: unlike in names and codes, they can't be part of it.
    """
    return clean(c).try_cast(f"decimal({precision},{scale})")


def safe_integer(c: ColumnOrName) -> Column:
    """Numeric text rounded half away from zero to an integer ('3.0' and '03' give 3)."""
    return clean(c).try_cast("decimal(38,0)").try_cast("int")


def day_of(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-year numbers crossed between two dates, not completed years."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("long")


def is_future(ts: ColumnOrName, as_of: str) -> Column:
    """Strictly after the clock; NULL stays NULL."""
    return _col(ts) > as_of_literal(as_of)


def invalid_amount(amount: ColumnOrName) -> Column:
    """Amount missing, zero or negative."""
    a = _col(amount)
    return a.isNull() | (a <= 0)


def invalid_date(ts: ColumnOrName, as_of: str) -> Column:
    """Timestamp missing or after the clock."""
    t = _col(ts)
    return t.isNull() | (t > as_of_literal(as_of))


def valid_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Both bounds present and end on or after start; never NULL."""
    return F.coalesce(_col(end) >= _col(start), F.lit(False))


def has_installments(installments: ColumnOrName, n: int = 3) -> Column:
    """Exactly ``n`` instalments; NULL stays NULL."""
    return _col(installments) == F.lit(n)


def valid_transaction(status: ColumnOrName, kind: ColumnOrName,
                      bad_amount: ColumnOrName, bad_date: ColumnOrName) -> Column:
    """The one shared definition: an approved purchase with a usable amount and date."""
    return ((_col(status) == "approved") & (_col(kind) == "purchase")
            & ~_col(bad_amount) & ~_col(bad_date))


def in_window(day: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Day within [start, end], both inclusive, under SQL three-valued logic."""
    d = _col(day)
    return (d >= _col(start)) & (d <= _col(end))


def round_half_away(x: ColumnOrName, digits: int = 0) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    scale = 10 ** digits
    value = _col(x).cast("double")
    if digits == 0:
        return F.round(value, 0)
    return F.round(value * F.lit(float(scale)), 0) / F.lit(float(scale))


def rate_pct(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """100 * part / whole in double precision, rounded; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
    return round_half_away(ratio, digits)


# Wall-clock arithmetic on timestamp_ntz values, independent of the session time zone
# (a cast to a zoned timestamp would shift by an hour across daylight-saving changes).
_EPOCH = "1970-01-01 00:00:00"


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in fractional hours; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3_600_000_000.0)


def hour_start(ts: ColumnOrName) -> Column:
    """The wall-clock hour a timestamp falls in, as timestamp_ntz."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def as_instant(ts: ColumnOrName) -> Column:
    """A zoned timestamp whose UTC reading equals the wall clock (for event-time windows)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                                               _col(ts)))


def from_instant(ts: ColumnOrName) -> Column:
    """Back from :func:`as_instant` to the wall-clock timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH).cast("timestamp_ntz"))
