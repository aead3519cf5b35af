"""Small column expressions used across the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Spark rounds a double through its shortest decimal text, so 1.005 becomes
    1.01, which is the reading of "half away from zero" that reports expect.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def rounded_cents(amount: Column) -> Column:
    """``rnd(amount, 2)`` for very many amounts: only those next to an exact half, or large ones, are rounded through text."""
    cents = amount * 100.0
    whole = F.rint(cents)
    near = (F.abs(cents - whole) < 0.499) & (F.abs(whole) < 1e11)
    # 0.0 is added so that a small negative amount gives 0.0 and not -0.0.
    return F.when(near, whole / 100.0 + 0.0).otherwise(F.round(amount, 2))


# Amounts below this many whole units are counted in millionths with 64-bit integers.
_COUNTED = 1e8


def exact(col: Column | str) -> Column:
    """An amount as a decimal of up to six places; NULL from 10^18 on."""
    return (F.col(col) if isinstance(col, str) else col).try_cast("decimal(24,6)")


def millionths(col: Column | str) -> Column:
    """An amount in millionths as a 64-bit integer; NULL from 10^8 on."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < _COUNTED, F.rint(c * F.lit(1e6)).cast("long"))


def whole_sum(number: Column) -> Column:
    """The sum of 64-bit integers as a decimal.

    Two plain sums, of millions and of what is left, take the place of one wide
    one: neither can overflow before billions of rows.
    """
    millions = F.coalesce(F.sum(F.call_function("div", number, F.lit(1_000_000))), F.lit(0)).cast("decimal(20,0)")
    return millions * F.lit(Decimal(1_000_000)) + F.coalesce(F.sum(number % 1_000_000), F.lit(0)).cast("decimal(20,0)")


def exact_sum(col: Column | str) -> Column:
    """The sum of the non-NULL amounts as a decimal of six places; NULL if there are none.

    It does not depend on the order of rows.  Only amounts of 10^8 and more are
    added as decimals, which takes several times as long.
    """
    c = F.col(col) if isinstance(col, str) else col
    counted = whole_sum(millionths(c)).cast("decimal(32,0)") * F.lit(Decimal("0.000001"))
    large = F.coalesce(F.sum(F.when(F.abs(c) >= _COUNTED, exact(c))), F.lit(0))
    return F.when(F.count(c) > 0, (counted + large).cast("decimal(34,6)"))


def rounded_quotient(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a decimal.

    Both are exact numbers (decimals or integers).  The rounding looks at the
    whole quotient and not at a double or a shortened decimal near it, so an
    exact half always rounds away.  NULL if either is NULL or the divisor is 0.
    """
    size = F.nullif(F.abs(den), F.lit(0))
    units = F.call_function("div", F.abs(num) * F.lit(Decimal(2 * 10**places)) + size, size * F.lit(Decimal(2)))
    value = units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when((num < 0) != (den < 0), -value).otherwise(value)


def rounded_mean(col: Column | str, places: int) -> Column:
    """The mean of the non-NULL amounts, rounded half away from zero, as a double."""
    return rounded_quotient(exact_sum(col), F.count(col), places).cast("double")


def rounded_deviation(col: Column | str, places: int) -> Column:
    """The sample deviation, rounded half away from zero.

    The last digits of a deviation depend on the order of rows; they are
    rounded off first, so that they cannot tip an exact half.
    """
    return F.round(F.round(F.stddev_samp(col), places + 7), places)


def classify(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """A CASE expression: the first ``(condition, value)`` whose condition holds wins.

    A NULL condition counts as not holding, so NULL inputs fall through to later
    rules and finally to ``default``.
    """
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        raise ValueError("classify needs at least one rule")
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false), as bigint."""
    return F.count_if(cond)


def mean_where(cond: Column, value: Column | str) -> Column:
    """Mean of ``value`` over the rows where ``cond`` holds; NULL if none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(F.when(cond, v))


def period_year(text: Column | str) -> Column:
    """A tax year stored as text, read as an integer.

    Outer spaces are removed and the text is read as a decimal number truncated
    toward zero ('2024.0' -> 2024, ' 2024' -> 2024); anything else ('2O24',
    'S/P', NULL) gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c.cast("string"))
    numeric = trimmed.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    # Only the digits before the point, so that no long fraction rounds up.
    return F.when(numeric, F.concat(F.regexp_extract(trimmed, r"^([+-]?\d*)", 1), F.lit(".0")).try_cast("decimal(38,1)").try_cast("int"))
