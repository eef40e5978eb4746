"""Decimal arithmetic on amounts with exact wei precision.

An amount is a decimal(38,18). Spark's built-in operators reduce the scale when a result could
exceed 38 digits, and `abs` and negation keep only 34 digits. These functions avoid that
precision loss.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import AMOUNT, WEI

ETH_DECIMALS = 18
_HEADROOM_DECIMAL_TYPE = "decimal(37,18)"
# Summing amounts up to this size takes over 10^14 rows to overflow.
_LARGE_AMOUNT_THRESHOLD = 10**6


def zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def zero_if_null(amount: Column) -> Column:
    return F.coalesce(amount, zero())


def sanitize_amount(amount: Column) -> Column:
    """Replace null and negative amounts with 0."""
    return F.greatest(amount, zero())


def to_plain_string(number: Column) -> Column:
    """Format a decimal as a string. Unlike `cast`, `try_cast` never uses scientific notation."""
    return number.try_cast("string")


def scale_base_units(units: Column, decimals: Column | int) -> Column:
    """Convert integer base units, which may be a string of any length, to a token amount.

    The result is rounded half up to 18 decimal places and overflows to null at 10^20.
    """
    exponent = F.lit(decimals).cast("string")
    return F.concat(to_plain_string(units), F.lit("E-"), exponent).try_cast(AMOUNT)


def from_wei(wei: Column) -> Column:
    return scale_base_units(wei, ETH_DECIMALS)


def to_wei(amount: Column) -> Column:
    return F.concat(to_plain_string(amount), F.lit(f"E{ETH_DECIMALS}")).cast(WEI)


def exact_sum(left: Column, right: Column) -> Column:
    return _apply_exact(operator.add, left, right)


def exact_difference(left: Column, right: Column) -> Column:
    return _apply_exact(operator.sub, left, right)


def _apply_exact(
    operation: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Compute in decimal(37,18), falling back to slower wei arithmetic for magnitudes >= 10^19."""
    fast_path = operation(
        left.try_cast(_HEADROOM_DECIMAL_TYPE), right.try_cast(_HEADROOM_DECIMAL_TYPE)
    )
    return F.coalesce(fast_path, from_wei(operation(to_wei(left), to_wei(right))))


def fee_wei(gas_used: Column, gas_price: Column) -> Column:
    """Compute the transaction fee in wei as a decimal, since it can overflow 64 bits."""
    return gas_used.cast("decimal(19,0)") * gas_price.cast("decimal(19,0)")


def mean(value: Column) -> Column:
    """Aggregate to a double mean, using the exact sum so partitioning cannot affect the result."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Return `total / count`, rounded once (half away from zero), or null if the count is 0."""
    divisor = count.cast(WEI) * F.lit(10 ** (ETH_DECIMALS - scale))
    rounding_offset = (divisor / F.when(total < 0, -2).otherwise(2)).cast(WEI)
    dividend = to_wei(total) + rounding_offset
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(28,0)"
    )
    return (quotient * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


@dataclass(frozen=True)
class WideSum:
    """An exact sum that may exceed decimal(38,18), split into two parts that can be re-aggregated.

    `whole` sums the integer parts of the rare large amounts and is null if there are none.
    `rest` sums their fractional parts and all other amounts.
    """

    whole: Column
    rest: Column

    def as_amount(self) -> Column:
        """Return the sum as a decimal(38,18), or null on overflow."""
        wei = F.try_add(
            F.try_multiply(self.whole, F.lit(10**ETH_DECIMALS)), to_wei(self.rest)
        )
        return F.when(self.whole.isNull(), self.rest).otherwise(from_wei(wei))

    def as_double(self) -> Column:
        approx_sum = self.whole.cast("double") + self.rest.cast("double")
        return F.coalesce(self.as_amount().cast("double"), approx_sum)

    def floor_and_fraction(self) -> tuple[Column, Column]:
        """Return the sum's floor and fractional part, usable as a composite sort key."""
        return F.coalesce(self.whole, F.lit(0)) + F.floor(self.rest), F.pmod(
            self.rest, F.lit(1)
        )

    def truncated(self) -> tuple[Column, Column]:
        """Return the integer part and a remainder in [-1, 1], both with the sign of the sum."""
        floor, fraction = self.floor_and_fraction()
        carry = (floor < 0).cast("tinyint")
        return floor + carry, (fraction - carry).cast(AMOUNT)


def wide_sum(amount: Column) -> WideSum:
    """Aggregate amounts to an exact sum without overflow, regardless of row count or magnitude."""
    is_large = ~amount.between(-_LARGE_AMOUNT_THRESHOLD, _LARGE_AMOUNT_THRESHOLD)
    return WideSum(
        F.sum(F.when(is_large, F.floor(amount).cast(WEI))),
        F.sum(F.when(is_large, F.pmod(amount, F.lit(1))).otherwise(amount)),
    )


def mean_amount(amount: Column) -> Column:
    """Compute the `mean` aggregate for amounts whose sum may overflow decimal(38,18)."""
    return F.try_divide(wide_sum(amount).as_double(), F.count(amount))


def rounded_wide_mean(
    units: Column, remainder: Column, count: Column, scale: int
) -> Column:
    """Compute `rounded_mean` from the parts returned by `WideSum.truncated`."""
    remaining_units = F.try_mod(units, count)
    quotient = F.try_divide(units - remaining_units, count).cast("decimal(21,0)")
    residual = remaining_units.cast("decimal(18,0)") + remainder.cast("decimal(19,18)")
    fraction = rounded_mean(residual.cast(AMOUNT), count, scale).cast(
        f"decimal({scale + 1},{scale})"
    )
    return (quotient + fraction).cast(f"decimal(38,{scale})")
