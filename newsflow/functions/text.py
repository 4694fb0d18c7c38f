"""Column expressions for text, numbers and times.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the separators U+001C..U+001F;
# Java's \s under (?U) covers the rest of that set.
_STRIP_RE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_WS_RUN_RE = r"(?U)[\s\x1c-\x1f]+"

# A plain decimal or scientific number, as a reader of typed text would accept it.
_NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 UTC instant with 0 to 9 fraction digits and a trailing Z.
_ISO_UTC_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z$"

# Raw classifier labels and the dashboard label they mean.
REAL_LABELS = ("LABEL_0", "REAL", "TRUE")
FAKE_LABELS = ("LABEL_1", "FAKE", "FALSE")

TOKEN_RE = "[A-Za-z0-9]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_RE = r"^[\x00-\x7f]*$"


def to_upper(c) -> Column:
    """Unicode upper case; ASCII text takes a plain ``translate`` with the same result.

    The fast path keeps the common case clear of the Unicode case-mapping
    tables, which cost seconds to load the first time a JVM uses them.
    """
    c = col_of(c)
    return F.when(c.rlike(_ASCII_RE), F.translate(c, _LOWER, _UPPER)).otherwise(F.upper(c))


def to_lower(c) -> Column:
    """Unicode lower case, with the same ASCII fast path as :func:`to_upper`."""
    c = col_of(c)
    return F.when(c.rlike(_ASCII_RE), F.translate(c, _UPPER, _LOWER)).otherwise(F.lower(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def is_blank(c) -> Column:
    """True for null text or text that is empty after stripping white space."""
    c = col_of(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def collapse_ws(c) -> Column:
    """Lower-case, turn each run of white space into one space, then strip."""
    return strip_ws(F.regexp_replace(to_lower(c), _WS_RUN_RE, " "))


def decode_utf8(c) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes; null stays null."""
    s = col_of(c).cast("string")
    return F.coalesce(F.try_validate_utf8(s), F.replace(F.make_valid_utf8(s), F.lit("�"), F.lit("")))


def decode_cell(c) -> Column:
    """A store cell as text: UTF-8 with invalid bytes dropped, null as ''."""
    return F.coalesce(decode_utf8(c), F.lit(""))


def normalize_label(c) -> Column:
    """Dashboard label: upper-cased and stripped; model labels mapped to REAL/FAKE; '' to UNKNOWN."""
    u = strip_ws(to_upper(F.coalesce(col_of(c), F.lit(""))))
    return (
        F.when(u.isin(*REAL_LABELS), F.lit("REAL"))
        .when(u.isin(*FAKE_LABELS), F.lit("FAKE"))
        .when(u == "", F.lit("UNKNOWN"))
        .otherwise(u)
    )


def number_or_null(c) -> Column:
    """Text read as a decimal or scientific number after stripping; null when unreadable."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(_NUMBER_RE), s.try_cast("double"))


def number_or_zero(c) -> Column:
    """Text read as a number after stripping; unreadable, null or NaN give 0."""
    v = number_or_null(c)
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def truncated_number(c, type_: str = "bigint") -> Column:
    """A JSON number or numeric text truncated toward zero; anything else null."""
    s = strip_ws(col_of(c))
    d = F.when(s.rlike(_NUMBER_RE), s.try_cast("decimal(38,9)"))
    return d.try_cast(type_)


def lenient_int(c, type_: str = "int") -> Column:
    """A JSON number or numeric text truncated toward zero; anything else 0."""
    return F.coalesce(truncated_number(c, type_), F.lit(0).cast(type_))


def is_number_text(c) -> Column:
    return strip_ws(col_of(c)).rlike(_NUMBER_RE)


def parse_iso_utc(c) -> Column:
    """ISO-8601 UTC text with 0-9 fraction digits and 'Z' as a timestamp; else null.

    Fractions beyond microseconds are truncated.
    """
    s = col_of(c)
    trimmed = F.regexp_replace(s, r"([.][0-9]{6})[0-9]+Z$", "$1Z")
    return F.when(s.rlike(_ISO_UTC_RE), F.try_to_timestamp(trimmed))


def iso_utc_text(ts) -> Column:
    """An instant as ISO-8601 UTC text with 0, 3 or 6 fraction digits, like Java's Instant."""
    t = F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.regexp_replace(t, r"([.]000)?000Z$|[.]000000Z$", "Z")


def format_percent(c) -> Column:
    """Fraction as a percentage with two decimals: 0.5 gives '50.00%'.

    ``format_number`` rounds half-even from the exact binary value of the double
    (0.50025 gives '50.02%'); its thousands separators are removed.
    """
    return F.concat(F.regexp_replace(F.format_number(col_of(c) * F.lit(100.0), 2), ",", ""), F.lit("%"))


def tokens(c) -> Column:
    """Lower-cased word tokens ([A-Za-z0-9]+ matches) of a text; an empty array for null.

    Tokens are ASCII, so an ASCII ``translate`` lower-cases them exactly and
    stays clear of the Unicode case-mapping tables ``lower`` loads.
    """
    return F.transform(
        F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(TOKEN_RE), 0),
        lambda w: F.translate(w, _UPPER, _LOWER),
    )


def token_set(c) -> Column:
    return F.array_sort(F.array_distinct(tokens(c)))


def utc_day(ts) -> Column:
    return F.to_date(col_of(ts))


def utc_hour(ts) -> Column:
    return F.date_trunc("hour", col_of(ts))


def seconds_between(later, earlier) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond precision)."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def millis_to_ts(c) -> Column:
    return F.timestamp_millis(col_of(c))
