"""Exact decimal arithmetic on money.

Money is ``decimal(8,2)``.  Products and ratios are computed on decimals and
rounded half away from zero (``round``, not banker's ``bround``), so results
are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(8,2)"
AMOUNT = "decimal(18,2)"
PERCENT = "decimal(15,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def sale_amount(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity, rounded to the cent, as ``decimal(18,2)``."""
    return F.round(money(price) * _col(quantity), 2).cast(AMOUNT)


def commission_percent(commission: Column | str, amount: Column, ratio_scale: int | None = None) -> Column:
    """100 * commission / amount, rounded half away from zero to 2 places.

    By default the quotient is exact before rounding (109.20 over 2912.00
    gives 3.75).  With ``ratio_scale`` the quotient itself is first rounded
    to that many places, as engines that keep the operands' scale do
    (``ratio_scale=2`` gives 4.00 for the same sale).  Null when the amount
    is null or zero, or the commission is null.
    """
    if ratio_scale is None:
        ratio = F.try_divide(money(commission) * F.lit(100), amount)
    else:
        ratio = F.round(F.try_divide(money(commission), amount), ratio_scale) * F.lit(100)
    return F.when(amount != 0, F.round(ratio, 2)).cast(PERCENT)


def expected_commission(price: Column | str, rate: str = "0.15") -> Column:
    """The house fee at ``rate`` of ``price``, rounded half away from zero to cents."""
    return F.round(money(price) * F.lit(rate).cast("decimal(4,2)"), 2).cast(MONEY)
