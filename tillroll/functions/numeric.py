"""Numeric expressions for money values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import LINE_TOTAL_TYPE, PRICE_TYPE


def nan_to_null(c: Column | str) -> Column:
    """A NaN double becomes null; every other value is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(p, s).

    Overflow raises under ANSI mode rather than silently turning into null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def try_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """As ``to_decimal`` but null when the value does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def cents(c: Column | str) -> Column:
    """Unit price rounded half away from zero to decimal(10,2)."""
    return to_decimal(c, PRICE_TYPE.precision, PRICE_TYPE.scale)


def line_total(quantity: Column | str, price_cents: Column | str) -> Column:
    """Quantity times the already rounded unit price, exact, as decimal(12,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price_cents) if isinstance(price_cents, str) else price_cents
    return (q.cast("decimal(10,0)") * p).cast(LINE_TOTAL_TYPE)
