"""Column expressions that turn journal text cells into typed values.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens import config

# A plain decimal: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal without an exponent, as label cells are read.
LABEL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Accepted timestamp layouts of journal cells.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?$"
_DOTTED_YMD = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DOTTED_DMY = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_BARE_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_TIMESTAMP = "|".join([_ISO, _DOTTED_YMD, _DOTTED_DMY, _BARE_DATE])
_LINE_ENDS = "\n\r\u0085\u2028\u2029"

# White space as Python's str.isspace() sees it: ASCII spaces, separators, NEL and the four
# information separators.
_UNICODE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def parse_timestamp(cell: Column) -> Column:
    """Parse a journal time cell into a TIMESTAMP_NTZ; anything else, impossible dates included, is null.

    Layouts: ``yyyy-MM-dd HH:mm[:ss[.fraction]]`` (space or ``T``), ``yyyy.MM.dd HH:mm:ss``,
    ``dd.MM.yyyy HH:mm`` and a bare ``yyyy-MM-dd`` (midnight). The wall-clock value is kept.
    One anchored pattern validates the text. Every layout has its digits at fixed places; they
    are cut out and assembled by ``try_make_timestamp_ntz``, which rejects impossible dates.
    """
    t = F.trim(cell)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(t, start, length).try_cast("int")

    day_first = F.substring(t, 3, 1) == "."
    year = F.when(day_first, part(7, 4)).otherwise(part(1, 4))
    month = F.when(day_first, part(4)).otherwise(part(6))
    day = F.when(day_first, part(1)).otherwise(part(9))
    # Seconds with up to six decimals; a line end may follow them.
    seconds = F.btrim(F.substring(t, 18, 9), F.lit(_LINE_ENDS)).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        year, month, day, *[F.coalesce(x, F.lit(0)) for x in (part(12), part(15))], F.coalesce(seconds, F.lit(0).cast("decimal(8,6)"))
    )
    return F.when(t.rlike(_TIMESTAMP), stamp)


def parse_decimal(cell: Column, comma_as_point: bool = True) -> Column:
    """Parse a money or price cell: trim, optionally read commas as points, then a plain decimal or null."""
    t = unicode_strip(cell)
    if comma_as_point:
        t = F.translate(t, ",", ".")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coerce_label(cell: Column, yes_no: bool = True) -> Column:
    """Read a self-assessment label cell as 1.0, 0.0, a plain number, or null.

    Boolean tokens are matched exactly; with ``yes_no`` the Yes/No spellings count too.
    A plain decimal (surrounding spaces allowed) passes through as its value.
    """
    ones = list(config.TRUE_TOKENS) + (list(config.YES_TOKENS) if yes_no else [])
    zeros = list(config.FALSE_TOKENS) + (list(config.NO_TOKENS) if yes_no else [])
    t = F.trim(cell)
    return (
        F.when(cell.isin(ones), F.lit(1.0))
        .when(cell.isin(zeros), F.lit(0.0))
        .when(t.rlike(LABEL_NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def label_source(source: Column, label: Column) -> Column:
    """Provenance of a label: the supplied source trimmed and lower-cased, else 'manual' when known, else ''."""
    given = F.lower(unicode_strip(F.coalesce(source, F.lit(""))))
    return F.when((given == "") & label.isNotNull(), F.lit("manual")).otherwise(given)


def unicode_strip(text: Column) -> Column:
    """Strip surrounding white space of any Unicode kind (``trim`` removes only spaces)."""
    return F.btrim(text, F.lit(_UNICODE_SPACE))


def combine_reviews(short_review: Column, long_review: Column) -> Column:
    """Short and long review joined by one space, each stripped, and the result stripped again."""
    s = unicode_strip(F.coalesce(short_review, F.lit("")))
    lg = unicode_strip(F.coalesce(long_review, F.lit("")))
    return unicode_strip(F.concat(s, F.lit(" "), lg))


def assign_session(open_time: Column, open_date: Column, supplied: Column) -> Column:
    """Session from the open hour, with bands one hour earlier before the clock change.

    Outside the bands the supplied session stays, with the listed renames and a default for missing.
    """
    hour = F.hour(open_time)
    after = open_date >= F.lit(config.SESSION_CUTOVER)
    fallback = supplied
    for old, new in config.SESSION_RENAMES.items():
        fallback = F.when(fallback == old, F.lit(new)).otherwise(fallback)
    fallback = F.coalesce(fallback, F.lit(config.SESSION_MISSING))
    expr = None
    for start, end, name in config.SESSION_BANDS:
        late = after & (hour >= start) & (hour < end)
        early = (~after) & (hour >= start - 1) & (hour < end - 1)
        cond = late | early
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(fallback)


def wall_micros(time: Column) -> Column:
    """Microseconds since 1970-01-01 on the wall clock, whatever the session's time zone."""
    minute = F.unix_date(time.cast("date")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minute * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` on the wall clock, whatever the session's time zone.

    Microsecond precision; null when either is null."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(60_000_000.0)


def time_text(time: Column) -> Column:
    """A zone-free time as 'yyyy-MM-dd HH:mm:ss'."""
    return F.substring(time.cast("timestamp_ntz").cast("string"), 1, 19)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
