"""Guarded arithmetic and tolerant parsing of counts delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator in double; NULL for a NULL operand or a zero
    divisor (the divisor is turned into NULL first, so nothing raises)."""
    den = _col(denominator).cast("double")
    return _col(numerator).cast("double") / F.nullif(den, F.lit(0.0))


def percent(numerator, denominator) -> Column:
    """numerator / denominator * 100 in double, with the guards of ratio().
    No rounding and no cap: a cumulative dose count may pass 100%."""
    return ratio(numerator, denominator) * F.lit(100.0)


# A count text is an optional minus and ASCII digits, optionally followed by
# a point and zeros only, once the surrounding spaces are removed.
COUNT_PATTERN = r"^-?[0-9]+(\.0+)?\z"


def parse_count(text) -> tuple[Column, Column]:
    """Convert a count delivered as text.

    Returns ``(value, valid)``.  NULL text gives NULL and is valid; text that
    is empty once surrounding spaces are removed gives 0; digits give their
    64-bit value.  Anything else (words, '12.5', '1,234', a Unicode minus,
    values beyond 64 bits) is invalid and its value is NULL.
    """
    raw = _col(text)
    t = F.trim(raw)
    digits = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    shaped = t.rlike(COUNT_PATTERN)
    number = F.when(shaped, digits.try_cast("bigint"))
    value = (F.when(raw.isNull(), F.lit(None).cast("bigint"))
             .when(t == F.lit(""), F.lit(0).cast("bigint"))
             .otherwise(number))
    valid = raw.isNull() | (t == F.lit("")) | number.isNotNull()
    return value, valid


def _strict(text, target: str) -> Column:
    """Text to ``target``: NULL stays NULL, text that is empty once spaces
    are removed becomes 0, other text must convert or the job fails.
    Numbers convert as Spark casts them (a double is truncated)."""
    raw = _col(text)
    t = F.trim(raw.cast("string"))
    converted = F.coalesce(raw.try_cast(target), t.try_cast(target))
    message = F.concat(F.lit(f"cannot convert to {target}: '"), raw.cast("string"), F.lit("'"))
    return (F.when(raw.isNull(), F.lit(None).cast(target))
            .when(t == F.lit(""), F.lit(0).cast(target))
            .when(converted.isNotNull(), converted)
            .otherwise(F.raise_error(message).cast(target)))


def to_double(text) -> Column:
    """Strict conversion to a 64-bit float ('1e3' is 1000.0)."""
    return _strict(text, "double")


def to_int(text) -> Column:
    """Strict conversion to a 32-bit integer; out-of-range text fails."""
    return _strict(text, "int")


def to_bigint(text) -> Column:
    """Strict conversion to a 64-bit integer; '12.0' and '12.7' fail."""
    return _strict(text, "bigint")
