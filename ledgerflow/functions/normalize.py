"""Column expressions that turn delivered text into typed values.

All of them are native Spark expressions (no Python UDF), so they run inside
whole-stage code generation next to the scan.  A value that does not parse
becomes NULL; the column checks report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY

ColumnOrName = Column | str

PLAIN_NUMBER = r"^(-?[0-9]+(\.[0-9]+)?)\z"
# The accepted date shapes, each with groups for its parts; any other text matches without groups.
DATE_SHAPES = (r"^(?:([1-3][0-9]{3})([0-9]{2})([0-9]{2})"
               r"|((?!0000)[0-9]{4})[-/_ .]([0-9]{2})[-/_ .]([0-9]{2})"
               r"|([0-9]{1,2})[-/_ .]([0-9]{1,2})[-/_ .]((?!0000)[0-9]{4})"
               r"|(?s:.*))\z")
ISO_PARTS = "$1$4$9-$2$5$8-$3$6$7"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_form(c: ColumnOrName) -> Column:
    """Key form of a statement, account or currency code.

    Trailing U+0020 blanks removed and upper-cased; leading and inner blanks
    are kept, so ``' A1'`` and ``'A1'`` stay different keys.
    """
    return F.upper(F.rtrim(_col(c)))


def parse_amount(c: ColumnOrName) -> Column:
    """Parse delivered amount text into ``decimal(19,4)``.

    Blanks (U+0020) are dropped.  If a comma precedes a dot, commas are
    thousands separators; if a dot precedes a comma, dots are.  Any comma
    left is the decimal point.  The result must be ``-?digits(.digits)?``;
    it is rounded to four decimals, halves away from zero.  Anything else
    (exponents, symbols, a trailing sign, two decimal points, overflow) is NULL.

    Most delivered amounts are plain numbers already; only the others are
    rewritten, and then extracted whole or not at all.
    """
    raw = _col(c)
    s = F.replace(raw, F.lit(" "), F.lit(""))
    s = (
        F.when(s.like("%,%.%"), F.replace(s, F.lit(","), F.lit("")))
        .when(s.like("%.%,%"), F.replace(s, F.lit("."), F.lit("")))
        .otherwise(s)
    )
    number = F.regexp_extract(F.translate(s, ",", "."), PLAIN_NUMBER, 1)
    return F.when(raw.rlike(PLAIN_NUMBER), raw).otherwise(number).try_cast(MONEY)


def parse_date(c: ColumnOrName) -> Column:
    """Parse delivered date text into a date.

    Exactly eight digits starting with 1, 2 or 3 read as ``yyyyMMdd``.
    Otherwise ``-``, ``/``, ``_`` and blanks become dots and the text must be
    ``yyyy.MM.dd`` or ``d.M.yyyy`` (one or two digit day and month).  A day
    that does not exist on the calendar, or year 0, gives NULL; so does any
    other shape.  Nothing is trimmed.

    One regular expression rewrites each accepted shape to ISO ``yyyy-M-d``
    text, and anything else to text without digits, which Spark's own day
    parser reads as NULL.
    """
    return F.regexp_replace(_col(c), DATE_SHAPES, ISO_PARTS).try_cast("date")


def parse_line_no(c: ColumnOrName) -> Column:
    """Parse a line number: surrounding blanks removed, ``-?digits`` within int range."""
    return F.regexp_extract(F.trim(_col(c)), r"^(-?[0-9]+)\z", 1).try_cast("int")
