"""Cleaning expressions for prices, counts, flags, phone numbers and URLs.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's ``trim`` removes only the space character, so a regex is used.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def price_first_integer(c: Column | str) -> Column:
    """Card price by the first-integer rule.

    Remove every comma, then read the first run of ASCII digits as a whole
    number; text without digits, or null, gives 0.  ``'$1,200.50'`` is 1200,
    ``'700-900'`` is 700 and ``'2br $950'`` is 2.
    """
    digits = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), "([0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def price_strip_symbols(c: Column | str) -> Column:
    """Price kept to its digits and dots, rounded half up to whole dollars.

    ``'700-900'`` becomes 700900 and ``'$1,200.50'`` 1201; empty or
    unparseable text (``'1.2.3'``) gives null.
    """
    kept = F.nullif(F.regexp_replace(_col(c), r"[^0-9.]", ""), F.lit(""))
    return F.round(kept.try_cast("decimal(38,6)"), 0).try_cast("bigint")


def coerce_count(c: Column | str) -> Column:
    """A small count from reply text: trimmed number rounded half up.

    Anything that is not a number, or a value above 99, gives null, so
    ``'1.5'`` is 2 and ``'two'`` is null.
    """
    num = F.round(strip_ws(c).try_cast("decimal(38,6)"), 0)
    return F.when(num <= 99, num.try_cast("int"))


def laundry_flag(c: Column | str) -> Column:
    """``'1'``/``'true'`` is true, ``'0'``/``'false'`` false, anything else null."""
    v = F.lower(strip_ws(c))
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))


def phone_key(c: Column | str) -> Column:
    """Phone key for duplicate detection: the ASCII digits, at most the last ten.

    ``'+1 (617) 555-0101'`` gives ``'6175550101'``; text without digits gives null.
    """
    digits = F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))
    return F.right(digits, F.lit(10))


def canonical_url(origin: str, href: Column | str) -> Column:
    """Site origin followed by the link up to, not including, its first ``'?'``."""
    return F.concat(F.lit(origin), F.substring_index(_col(href), "?", 1))


def empty_as_null(c: Column | str) -> Column:
    """Treat an empty string as null."""
    return F.nullif(_col(c), F.lit(""))


# A phone-like run: a digit, seven or more digits, hyphens, white space or
# parentheses, then a digit.  ``(?U)`` makes ``\s`` cover Unicode spaces.
PHONE_LIKE = r"(?U)[0-9][-0-9\s()]{7,}[0-9]"


def has_phone_like(c: Column | str) -> Column:
    """True when the text contains a phone-like run of digits."""
    return _col(c).rlike(PHONE_LIKE)


def blocked_terms_pattern(terms: list[str]) -> str:
    """Case-insensitive whole-word pattern for a list of literal terms.

    A term matches when no letter, digit or underscore stands right before or
    right after it.
    """
    import re

    alts = "|".join(re.escape(t).replace("\\ ", " ") for t in terms)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])(?:{alts})(?![\p{{L}}\p{{N}}_])"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
