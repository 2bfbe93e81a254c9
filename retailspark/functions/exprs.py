"""Column expressions for commerce rules.

All of them stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as revenue (the order was paid and not cancelled).
ELIGIBLE_STATUSES = ("delivered", "returned", "shipped", "paid")
# Statuses that imply the order has left the warehouse.
SHIPPED_STATUSES = ("delivered", "returned", "shipped")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", unit_price="unit_price",
                 discount="discount_amount") -> Column:
    """quantity x unit_price - discount, a missing discount counting as 0."""
    return col(quantity) * col(unit_price) - F.coalesce(col(discount), F.lit(0.0))


def discount_share(quantity="quantity", unit_price="unit_price",
                   discount="discount_amount") -> Column:
    """discount / gross amount when the gross amount is positive, else 0."""
    gross = col(quantity) * col(unit_price)
    disc = F.coalesce(col(discount), F.lit(0.0))
    return F.when(gross > 0, F.try_divide(disc, gross)).otherwise(F.lit(0.0))


def flag(cond: Column) -> Column:
    """Boolean condition as an int 0/1 flag; an unknown (null) result is 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def ratio(num, den, default=None) -> Column:
    """num / den when den > 0, else ``default`` (null unless given)."""
    fallback = F.lit(default) if default is not None else F.lit(None).cast("double")
    return F.when(col(den) > 0, F.try_divide(col(num), col(den))).otherwise(fallback)


def nonzero_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null (negative divisors allowed)."""
    return F.try_divide(col(num).cast("double"), col(den))


def gross_margin(price="price", cogs="cogs") -> Column:
    """(price - cogs) / price, null when price is 0 or null."""
    return F.when(col(price) != 0, (col(price) - col(cogs)) / col(price))


def is_eligible(status="order_status") -> Column:
    return flag(col(status).isin(*ELIGIBLE_STATUSES))


def days_between(later, earlier) -> Column:
    return F.datediff(col(later), col(earlier))


def count_if(cond: Column) -> Column:
    return F.sum(flag(cond)).cast("long")


def zero_if_null(c, dtype: str | None = None) -> Column:
    value = F.coalesce(col(c), F.lit(0))
    return value.cast(dtype) if dtype else value
