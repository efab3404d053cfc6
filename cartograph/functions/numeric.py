"""Numeric helpers: one rounding rule everywhere, lenient price parsing and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from cartograph.functions.text import trim_ws

# A price is plain decimal text: optional sign, digits, optional fraction. Thousands separators,
# words such as "Liên hệ" and empty text are not prices.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals as floor(x * 10^places + 0.5) / 10^places.

    Spark's ``round`` works on the decimal expansion of the double and engines disagree on it
    (57/800 at 4 places), so every rounded output uses this one formula.
    """
    scale = float(10**places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Ratio of two non-negative counts rounded half up to ``places`` decimals, exact ties included.

    Whole numbers decide the rounding: as a double, 57/800 lies just below 0.07125 and would go down.
    """
    scale = 10**places
    units = F.call_function("div", numerator * (2 * scale) + denominator, denominator * 2)
    return units.cast("double") / F.lit(float(scale))


def quotient_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up to ``places`` decimals; null if the denominator is null or zero.

    The half is added before dividing, so that exact ties of whole numbers (as prices and counts are) go up: dividing
    first may leave a double just below the tie.
    """
    scale = float(10**places)
    numerator, denominator = numerator.cast("double"), denominator.cast("double")
    return F.floor(F.try_divide(numerator * (2 * scale) + denominator, denominator * 2)).cast("double") / F.lit(scale)


def parse_price(col: Column, dtype: DataType | None = None) -> Column:
    """Read a price leniently as a double: trimmed decimal text, otherwise null.

    Numeric inputs are cast directly; text such as ``215000.0`` gives 215000, ``215.000`` gives 215 and
    ``215,000``, ``Liên hệ`` or empty text give null.
    """
    if dtype is not None and isinstance(dtype, NumericType):
        return col.cast("double")
    text = trim_ws(col.cast(StringType()))
    return F.when(text.rlike(PRICE_PATTERN), text.cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is null or zero (never an error)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
