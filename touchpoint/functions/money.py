"""Money expressions of the attribution: revenue, profit and narrowing to decimal(6,2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchpoint.schemas import MONEY


def to_money(x: Column) -> Column:
    """Round half-up to cents and narrow to decimal(6,2); null when it does not fit.

    Decimal arithmetic stays exact up to here, so rounding happens once.
    """
    return F.round(x, 2).try_cast(MONEY)


def total_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """Unrounded revenue as the shop defines it: price x quantity x discount.

    The discount multiplies (it is not ``1 - discount``); null in gives null out.
    """
    return price * quantity * discount


def profit(price: Column, quantity: Column, discount: Column,
           shipping_cost: Column, commission_rate: Column) -> Column:
    """Unrounded profit: (unrounded revenue - shipping_cost) x commission_rate; may be negative."""
    return (total_amount(price, quantity, discount) - shipping_cost) * commission_rate
