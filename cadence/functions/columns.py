"""Column expressions shared by every model.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and can be used in
``select``, ``where`` and ``agg`` alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text written in place of a NULL part of a surrogate key, so that NULL and the
# empty string hash differently and keys stay compatible with earlier builds.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``-``.

    Each NULL part is replaced by a fixed sentinel first (``concat_ws`` would
    silently drop it and merge distinct keys).
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.btrim(col_of(c), F.lit(" "))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing ASCII whitespace (space, tab, CR, LF, FF, VT)."""
    return F.btrim(col_of(c), F.lit(" \t\n\r\f\x0b"))


def is_blank(c: str | Column) -> Column:
    """True for empty text or text made only of U+0020 spaces; NULL stays NULL."""
    return trim_spaces(c) == F.lit("")


def partial_date_parts(c: str | Column) -> tuple[Column, Column]:
    """Year and month of a ``YYYY-MM-DD`` or ``YYYY`` text.

    ``YYYY-MM-DD`` gives (year, month) taken by position and not checked
    against a calendar, ``YYYY`` gives (year, NULL), anything else NULLs.
    Anchors use ``\\z`` so a trailing newline does not match.
    """
    text = col_of(c)
    full = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    year_only = text.rlike(r"^[0-9]{4}\z")
    year = (
        F.when(full, F.substring(text, 1, 4).cast("int"))
        .when(year_only, text.cast("int"))
    )
    month = F.when(full, F.substring(text, 6, 2).cast("int"))
    return year, month


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Cast a double to a decimal via its shortest text, rounding half away from zero."""
    return col_of(c).cast(DecimalType(precision, scale))


def exact_decimal(c: str | Column) -> Column:
    """A double as an exact decimal of its shortest text (for exact arithmetic)."""
    return col_of(c).cast(DecimalType(38, 18))


def mean_of_two(a: str | Column, b: str | Column, scale: int = 4) -> Column:
    """(a + b) / 2 in exact decimals, rounded half away from zero to ``scale`` places."""
    total = exact_decimal(a) + exact_decimal(b)
    return F.round(total / F.lit(2), scale).cast(DecimalType(scale + 1, scale))


def round_ratio(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    Works on integral or decimal numerators and a positive integral
    denominator. The quotient is formed with integer division on exact
    decimals, so no binary rounding happens before the final rounding.
    NULL when the denominator is 0 or NULL, or the numerator is NULL.
    """
    num = col_of(numerator).cast(DecimalType(38, 6))
    den = col_of(denominator).cast("long")
    scaled = F.abs(num) * F.lit(2 * 10**places) + den.cast(DecimalType(38, 0))
    # ``div`` on decimals is exact truncating division returning a bigint.
    quotient = F.call_function("div", scaled, (den * F.lit(2)).cast(DecimalType(38, 0)))
    # The quotient is an exact integer below 2^53 and 10^places is exact, so
    # one binary division yields the double nearest to quotient / 10^places.
    rounded = quotient.cast("double") / F.lit(float(10**places))
    return F.when((den > 0) & num.isNotNull(), F.signum(num) * rounded)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double or decimal half away from zero (Spark's ``round`` does)."""
    return F.round(col_of(c), places)


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds; ``default`` otherwise.

    A condition that evaluates to NULL counts as not holding, so NULL inputs
    fall through to the default.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def threshold_tier(
    c: str | Column, cuts: Sequence[tuple[float, str]], default: str, op: str = ">="
) -> Column:
    """Label a value by ordered cut points, first match wins.

    ``cuts`` is a list of (cut, label) tested in order with ``op``
    (``>=`` for descending cut lists, ``<`` for ascending ones).
    """
    value = col_of(c)
    tests = {">=": value.__ge__, ">": value.__gt__, "<": value.__lt__, "<=": value.__le__}[op]
    return first_match([(tests(F.lit(cut)), label) for cut, label in cuts], default)


def timestamp_lit(moment: datetime) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` as a decimal (microsecond precision)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast(DecimalType(38, 0)) / F.lit(Decimal(3_600_000_000))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def simple_lower(c: str | Column) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` applies two context rules of full case mapping:
    a final capital sigma becomes a final small sigma, and a dotted capital I
    becomes two characters. Mapping those two letters first makes the
    result a character-by-character mapping. ASCII text has neither and takes the shorter way.
    """
    text = col_of(c)
    is_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i")))
