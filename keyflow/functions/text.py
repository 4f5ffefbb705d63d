"""String expressions. *Trim* removes leading and trailing spaces; *strip* does so for all Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip ``text``, returning null if the result is empty."""
    stripped = strip(text)
    return F.when(stripped != "", stripped)


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace. Never returns null."""
    return F.coalesce(strip(text) == "", F.lit(True))


def parse_integer(text: Column, pattern: str) -> Column:
    """Parse the first capture group of ``pattern`` as a bigint; null on overflow or if ``text`` is not a full match."""
    return F.regexp_extract(text, rf"\A{pattern}\z", 1).try_cast("bigint")


def first_matching_label(**labels: Column) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in labels.items()]
    )
