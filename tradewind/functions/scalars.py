"""Scalar column helpers.

They are built from ``pyspark.sql.functions`` only, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the CSV readers of common data tools treat as a missing value by
# default; a cell equal to one of these, exactly, is loaded as NULL.
MISSING_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, rounded down.

    23:00 to 01:00 the next day is 0 and one hour backwards is -1. On
    ``timestamp_ntz`` values no time zone or daylight-saving shift applies.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def month_label(day: Column | str) -> Column:
    """'yyyy-MM' of a date, taken from its ISO text so no zone is involved."""
    return F.substring(_col(day).cast("string"), 1, 7)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_of(value: Column | str) -> Column:
    """Mean of the non-NULL values as a double.

    The sum is exact (integer or decimal) and is divided once, so the result
    does not depend on the order rows are added in.
    """
    v = _col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def percent_rounded(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero, as a double.

    Both inputs are exact numbers (integers or decimals with at most two
    places); the rounding is done in integer arithmetic on cents, so a true
    tie such as 12.125 always rounds away from zero. NULL when whole is 0.
    """
    scale = 10 ** places
    p = (part.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    w = (whole.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    # floor((|p| * 100 * scale * 2 + |w|) / (2 * |w|)) == round-half-up of |p| * 100 * scale / |w|
    num = F.abs(p) * F.lit(200 * scale) + F.abs(w)
    den = F.abs(w) * F.lit(2)
    units = F.when(w != 0, (num - F.pmod(num, den)) / den)
    sign = F.when((p < 0) != (w < 0), F.lit(-1)).otherwise(F.lit(1))
    return (units * sign).cast("double") / F.lit(float(scale))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
