"""Column expressions that render typed values as report and document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters XML 1.0 cannot carry: the C0 controls other than tab, LF and CR.
XML_FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(c: ColumnOrName) -> Column:
    """Two decimals, halves away from zero, dot, no grouping; NULL becomes ''.

    The rounded decimal is printed as a plain number, so a value that rounds
    to zero prints ``0.00`` (never ``-0.00``).
    """
    return F.coalesce(F.round(_col(c), 2).cast("decimal(38,2)").cast("string"), F.lit(""))


def format_date(c: ColumnOrName) -> Column:
    """ISO day ``yyyy-MM-dd``; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_midnight(c: ColumnOrName) -> Column:
    """A day as ``yyyy-MM-ddT00:00:00``, as the document's period fields are written."""
    return F.concat(F.date_format(_col(c), "yyyy-MM-dd"), F.lit("T00:00:00"))


def format_instant(c: ColumnOrName) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSS``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS")


def xml_text(c: ColumnOrName) -> Column:
    """Text safe for an XML element: characters XML cannot carry are removed."""
    return F.regexp_replace(_col(c), XML_FORBIDDEN, "")
