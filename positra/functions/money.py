"""Decimal money arithmetic used when valuing positions and lots.

Inputs are ``decimal(18,4)`` quantities and prices and ``decimal(18,2)`` money;
products are exact decimals rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reprice(price: Column, fraction: Column) -> Column:
    """price x (1 + fraction), rounded to 4 places (a price noise or move)."""
    return F.round(price * (F.lit(1) + fraction), 4).cast("decimal(18,4)")


def market_value(quantity: Column, price: Column) -> Column:
    """round(quantity x price, 2)."""
    return F.round(quantity * price, 2).cast("decimal(18,2)")


def mark_to_market(quantity: Column, price: Column, cost: Column, fraction: Column | None = None) -> dict[str, Column]:
    """Price (repriced first when ``fraction`` is given), value and gain/loss of a holding."""
    p = reprice(price, fraction) if fraction is not None else price.cast("decimal(18,4)")
    v = market_value(quantity, p)
    return {"price": p, "market_value": v, "unrealized_gain_loss": (v - cost).cast("decimal(18,2)")}


def lot_cost_basis(remaining_quantity: Column, purchase_price: Column) -> Column:
    """Cost of a lot: round(remaining quantity x purchase price, 2)."""
    return market_value(remaining_quantity, purchase_price)


def average_cost_total(average_cost: Column, quantity: Column) -> Column:
    """Total cost from a per-unit average cost: round(average x quantity, 2)."""
    return market_value(quantity, average_cost)
