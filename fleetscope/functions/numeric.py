"""Exact numeric helpers.

Report percentages and means are rounded on exact rationals, not on doubles:
``3.57 + 0.5 * 3.57`` must come out as ``5.36``, which double arithmetic
misses. Counts and sums are turned into integer hundredths (or
ten-thousandths) with integral division on ``decimal(38, 0)`` values, which
cannot overflow for any realistic group size, and only the final value is
divided into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import strip_ws

_EXACT = "decimal(38,0)"

# Trimmed text that reads as a plain decimal number with a whole value:
# 12, +12, 12., 12.000, .0 (no thousands separators, exponents or units).
WHOLE_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers, as a long; null when ``den`` is 0."""
    n = num.cast(_EXACT)
    d = F.nullif(den.cast(_EXACT), F.lit(0).cast(_EXACT))
    return ((n - n % d) / d).cast("long")


def round_half_up_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both operands must be non-negative integers; null when ``den`` is 0.
    """
    scale = 10**places
    n = _col(num).cast(_EXACT)
    d = _col(den).cast(_EXACT)
    units = floor_div(n * (2 * scale) + d, d * 2)
    return units / F.lit(scale)


def round_half_even_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half to even to ``places`` decimals, as a double."""
    scale = 10**places
    n = _col(num).cast(_EXACT) * scale
    d = _col(den).cast(_EXACT)
    q = floor_div(n, d)
    twice_rest = (n - q.cast(_EXACT) * d) * 2
    bump = F.when(twice_rest > d, 1).when((twice_rest == d) & (q % 2 == 1), 1).otherwise(0)
    return (q + bump) / F.lit(scale)


def pct_hundredths(hits: Column | str, total: Column | str) -> Column:
    """``100 * hits / total`` in whole hundredths, rounded half away from zero."""
    h = _col(hits).cast(_EXACT)
    t = _col(total).cast(_EXACT)
    return floor_div(h * 20000 + t, t * 2)


def exact_pct(hits: Column | str, total: Column | str) -> Column:
    """Percentage rounded half away from zero to 2 decimals; null when ``total`` is 0."""
    return pct_hundredths(hits, total) / F.lit(100)


def exact_mean(total: Column | str, count: Column | str, places: int = 4) -> Column:
    """Mean of non-negative integers rounded half away from zero; null when ``count`` is 0."""
    return round_half_up_ratio(total, count, places)


def whole_number(c: Column | str) -> Column:
    """Parse text holding a plain whole number into an int; anything else is null.

    ``12``, `` 12 `` and ``12.0`` give 12; ``1,204``, ``n/a``, ``12d``,
    ``NaN``, ``12.5`` and values beyond the int range give null.
    """
    t = strip_ws(_col(c).cast("string"))
    digits = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    value = F.when(digits.rlike("[0-9]"), digits.try_cast("int")).otherwise(F.lit(0))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), value)


def safe_double(c: Column | str, fill: float | None = None) -> Column:
    """Cast to double with NaN turned into null, then nulls into ``fill`` if given."""
    x = _col(c).try_cast("double")
    x = F.when(~F.isnan(x), x)
    return F.coalesce(x, F.lit(float(fill))) if fill is not None else x


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into ``[lo, hi]``; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))
