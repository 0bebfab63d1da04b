"""Distance expressions. Sum and compare in exact decimal metres, then convert to kilometres."""

from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_KM = 1000


def km(metres: Column | str) -> Column:
    """Convert metres to floating-point kilometres."""
    metres = F.col(metres) if isinstance(metres, str) else metres
    return metres.cast("double") / METRES_PER_KM


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def km_between(start_metres: Column, end_metres: Column) -> Column:
    """Return ``end_metres - start_metres`` in kilometres, using exact decimal subtraction.

    At precision 38 Spark reduces the result's scale to avoid overflow, so the last three
    decimal places are subtracted separately.
    """
    coarse_diff = F.floor(end_metres, 6) - F.floor(start_metres, 6)
    micrometre = F.lit(Decimal("0.000001"))
    return km(coarse_diff) + km(
        F.pmod(end_metres, micrometre) - F.pmod(start_metres, micrometre)
    )


def rounded_km(
    metres: Column, factor: Fraction, half_even: bool, less: Decimal = Decimal(0)
) -> Column:
    """Return ``(metres - less) * factor`` in decimal kilometres, rounded once to two places.

    Ties round to even if ``half_even`` is set, otherwise away from zero. The integer and fractional
    parts are multiplied separately to avoid precision loss. Direct division could turn a near-tie
    into a tie, so an even number of hundredths is split off and only the remainder is divided.
    """
    divisor = factor.denominator * METRES_PER_KM // 100
    int_part = (F.floor(metres) - floor(less)) * factor.numerator
    frac_part = (
        F.pmod(metres, 1).cast("decimal(10,9)") - (less - floor(less))
    ) * factor.numerator
    remainder = F.pmod(int_part, 2 * divisor).cast("decimal(10,0)")
    even_hundredths = ((int_part - remainder) / divisor).cast("decimal(32,0)")
    residual = (remainder + frac_part).cast("decimal(30,20)") / divisor
    half = Decimal("0.5")
    half_up = F.when(metres < less, F.ceil(residual - half)).otherwise(
        F.floor(residual + half)
    )
    return (even_hundredths + (F.bround(residual) if half_even else half_up)) * Decimal(
        "0.01"
    )


def strip_trailing_zeros(number: Column) -> Column:
    """Format a decimal without trailing zeros or a trailing point. Requires a nonzero scale."""
    return F.regexp_replace(number.cast("string"), r"\.?0+$", "")
