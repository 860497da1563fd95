"""Reusable column expressions.

Everything here is composed from ``pyspark.sql.functions`` so Catalyst can
push, fold and code-generate it; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# Integer text as a row parser accepts it: optional sign, digits, optional surrounding blanks.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Decimal or exponent text.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The same, plus the special words nan / inf / infinity in any case.
FLOAT_PATTERN = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(key: str | Column, salt: str = "0") -> Column:
    """A repeatable number in [0, 1) from a key.

    The first 8 hex digits of ``md5(salt + ':' + key)`` read as an unsigned
    32-bit integer, over 2^32.  It depends only on the key's text, never on
    row order or partitioning, so a split made with it repeats exactly.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def keyed_bucket(key: str | Column, n: int, salt: str) -> Column:
    """A repeatable bucket in 0..n-1 from a key (used for cross-validation folds)."""
    return F.floor(keyed_uniform(key, salt) * F.lit(n)).cast("int")


def trunc_seconds(c: str | Column) -> Column:
    """Drop the fraction of a time in seconds toward zero, as a long (NULL for NaN or infinity)."""
    return _col(c).try_cast("long")


def is_usable_number(c: str | Column) -> Column:
    """Non-NULL and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def parse_int_strict(c: str | Column, to: str = "int") -> Column:
    """Text to integer; NULL unless the whole text is an integer ('12.0', '1e3', 'n/a' give NULL)."""
    x = _col(c)
    return F.when(x.rlike(INT_PATTERN), F.trim(x).try_cast(to))


def parse_float_strict(c: str | Column, to: str = "float", finite: bool = False) -> Column:
    """Text to floating point; NULL unless the text is a decimal or exponent number.

    With ``finite``, the words for NaN and infinity and numbers beyond the type's range give NULL too.
    """
    x = _col(c)
    value = F.when(x.rlike(DECIMAL_PATTERN if finite else FLOAT_PATTERN), F.trim(x).try_cast(to))
    return F.when(F.abs(value) < float("inf"), value) if finite else value


def relative_error_sum(actual: str | Column, predicted: str | Column, denominator: str,
                       weight: str | Column | None = None) -> Column:
    """Sum of ``|predicted - actual| / d`` over rows where ``d`` is not 0, each counted ``weight`` times.

    ``denominator`` is ``'label'`` (d = actual) or ``'prediction'`` (d = predicted).
    Zero denominators add nothing but still count in the caller's row count,
    and negative denominators give negative terms.
    """
    y, p = _col(actual), _col(predicted)
    if denominator == "label":
        d = y
    elif denominator == "prediction":
        d = p
    else:
        raise ValueError("denominator must be 'label' or 'prediction'")
    error = F.abs(p - y) / d
    return F.sum(F.when(d != 0, error if weight is None else error * _col(weight)))
