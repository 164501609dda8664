"""Numeric parsing, NULL-aware sums and exact ratios.

Unknown values are NULL and never zero. Sums come in two flavours because
the warehouse queries (a sum with no values is NULL) and the analyses (a
sum with no values is 0) disagree; each query states which one it uses.
Ratios are computed on doubles with try_divide so a zero denominator gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safra import lookups

# Plain decimal notation: optional sign, digits with an optional point, an
# optional exponent. "1,5", "NaN" and "inf" do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, markers=lookups.NULL_MARKERS,
                  dtype: str = "decimal(18,2)") -> Column:
    """A measure as a decimal; markers and any non-number give NULL.

    The text must already be trimmed. '1e3' is 1000, '1,5' is NULL.
    """
    t = _col(text)
    return (F.when(t.isin(*markers), F.lit(None))
            .when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))
            .cast(dtype))


def parse_whole_number(text: Column | str, dtype: str = "long") -> Column:
    """A code or year as an integer: '2020.0' is 2020; '2020.5' or 'n/a' is NULL."""
    t = _col(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)[.]?0*$", 1)
    scaled = F.when(t.rlike("[eE]") & t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)"))
    return F.coalesce(F.nullif(whole, F.lit("")).try_cast(dtype),
                      F.when(scaled == F.floor(scaled), scaled.try_cast(dtype))).cast(dtype)


def exact_sum(c: Column | str) -> Column:
    """SUM that skips NULLs; NULL when the group has no value."""
    return F.sum(_col(c))


def zero_sum(c: Column | str) -> Column:
    """SUM that skips NULLs; 0 when the group has no value."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _div(a: Column, b: Column) -> Column:
    # Integral division, exact on decimals.
    return F.call_function("div", a, b)


def rounded_percent(num: Column | str, den: Column | str, digits: int = 2,
                    factor: int = 100) -> Column:
    """round(factor * num / den, digits), halves away from zero, as a double.

    Computed in integer arithmetic on the unscaled values of two-decimal
    inputs, so the result is exact before the final conversion to double.
    NULL when either input is NULL or den is 0.
    """
    n = (_col(num) * 100).cast("decimal(38,0)")
    d = (_col(den) * 100).cast("decimal(38,0)")
    scaled = n * F.lit(factor * 10 ** digits).cast("decimal(38,0)")
    q = _div(F.abs(scaled) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * q).cast("double") / F.lit(10.0 ** digits))
