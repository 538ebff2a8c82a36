"""Word tests, period keys and text formats used by the cleaning steps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whole-string anchors: \A and \z, because $ would also match before a final
# line break.
ASCII_WORD = r"\A[a-zA-Z]+\z"
# Hebrew letters U+05D0 to U+05EA, final forms included; points and
# punctuation are outside this block.
HEBREW_WORD = r"\A[\x{05D0}-\x{05EA}]+\z"
ASCII_DIGITS = r"\A[0-9]+\z"
# Leading or trailing characters up to U+0020, as java.lang.String.trim removes.
_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def ascii_word(c) -> Column:
    """True when the whole value is one or more ASCII letters."""
    return _col(c).rlike(ASCII_WORD)


def hebrew_word(c) -> Column:
    """True when the whole value is one or more Hebrew letters."""
    return _col(c).rlike(HEBREW_WORD)


def java_trim(c) -> Column:
    """Remove leading and trailing characters up to U+0020.

    A non-breaking space or a byte-order mark is kept, as String.trim keeps it.
    """
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def period_of(year, width: int) -> Column:
    """year - (year mod width): the first year of its decade, century, ..."""
    y = _col(year)
    return (y - F.pmod(y, F.lit(width))).cast("int")


def decade_of(year) -> Column:
    return period_of(year, 10)


def century_of(year) -> Column:
    return period_of(year, 100)


def format_java_double(value: float) -> str:
    """Write a double as java.lang.Double.toString does (shortest round-trip digits).

    Plain notation with at least one fractional digit for 1e-3 <= |x| < 1e7,
    otherwise ``d.dddE<exp>``.
    """
    if value != value:
        return "NaN"
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if str(value).startswith("-") else "0.0"
    sign, digits, exponent = Decimal(repr(value)).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.text * 10**point
    point = len(digits) + exponent
    prefix = "-" if sign else ""
    if 1e-3 <= abs(value) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{text}"
        whole = text[:point].ljust(point, "0")
        frac = text[point:] or "0"
        return f"{prefix}{whole}.{frac}"
    mantissa = text[0] + "." + (text[1:] or "0")
    return f"{prefix}{mantissa}E{point - 1}"


def java_double_string(c) -> Column:
    """Column form of :func:`format_java_double`, made of built-in expressions.

    Spark's cast writes this layout, but JVMs before 19 sometimes with one
    digit more than it takes.  Where 16 digits read back as the same number,
    they are used instead.
    """
    v = _col(c)
    text, short = v.cast("string"), F.format_string("%.15e", v)
    whole = lambda t: F.when(t.endswith("."), F.concat(t, F.lit("0"))).otherwise(t)
    plain = whole(F.regexp_replace(short.try_cast("decimal(38,22)").cast("string"), "0+$", ""))
    scientific = F.concat(whole(F.regexp_replace(short, "0*e.*", "")), F.lit("E"), F.regexp_extract(short, "e(.*)", 1).try_cast("int").cast("string"))
    size = F.abs(v)
    return (F.when(v.isNull() | (F.length(text) < 19) | (short.try_cast("double") != v) | F.isnan(v), text)
             .when((size >= 1e-3) & (size < 1e7), plain).otherwise(scientific))
