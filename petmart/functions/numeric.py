"""Exact decimal helpers: unscaled integers, half-up means and safe ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unscaled(col: Column | str, scale: int) -> Column:
    """Decimal -> its unscaled integer (e.g. cents for scale 2), as bigint."""
    return (_c(col) * F.lit(10**scale)).cast("bigint")


def mean_half_up(
    unscaled_sum: Column | str,
    count: Column | str,
    in_scale: int,
    out_type: DecimalType,
) -> Column:
    """Exact ``round(sum / count, out_scale)`` with HALF_UP, from integer parts.

    ``unscaled_sum`` is the sum of the values as integers at ``in_scale``
    (e.g. cents). Working in integers avoids rounding twice, which decimal
    division (cut to a fixed scale first) can do for large counts.
    NULL when ``count`` is 0 or NULL or the sum is NULL.
    """
    s, n = _c(unscaled_sum).cast("bigint"), _c(count).cast("bigint")
    k = out_type.scale
    shift = 10 ** max(k - in_scale, 0)
    drop = 10 ** max(in_scale - k, 0)
    num = F.abs(s) * F.lit(2 * shift) + n * F.lit(drop)
    den = F.when(n > 0, n * F.lit(2 * drop))
    # num - (num mod den) is a multiple of den, so the decimal quotient is exact.
    exact = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    q = exact.cast("bigint")
    signed = F.when(s < 0, -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-k)).cast(DecimalType(k + 1, k))
    value = signed.cast("decimal(38,0)") * step
    return F.when((n > 0) & s.isNotNull(), value.cast(out_type))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
